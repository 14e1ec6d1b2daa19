"""Where a pattern matches in a text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.llm.columns import let

BLOCK = 500


def matches_and_gaps(text: Column, pattern: str) -> tuple[Column, Column]:
    """The matches from left to right, and the stretches of text before, between and after them."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)


def match_spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Array of (start, kind, end) in code points, end exclusive, of the matches to keep.

    Matches are placed in blocks, each from the end of the block before, because adding to an
    array copies it.
    """
    empty = F.expr("array()").cast("array<struct<start:int,kind:string,end:int>>")
    found, gaps = matches_and_gaps(text, pattern)
    span = lambda part: F.length(part["gap"]) + F.length(part["match"])

    def placed(done: Column, part: Column) -> Column:
        end = done["at"] + span(part)
        place = F.array(F.struct((end - F.length(part["match"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.when(
            keep(part["match"]), place).otherwise(empty) if keep else place).alias("spans"))

    def in_blocks(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")),
                             lambda k: F.slice(parts, k * BLOCK + 1, F.lit(BLOCK)))
        return let(blocks, lambda own: F.flatten(F.zip_with(own, _starts(own), lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), empty.alias("spans")), placed)["spans"])))

    def _starts(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, part: total + span(part)))
        return F.aggregate(sizes, F.array(F.lit(0)), lambda starts, size: F.concat(
            starts, F.array(F.element_at(starts, -1) + size)), lambda starts: F.slice(starts, 1, F.size(starts) - 1))

    parts = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(F.size(found) > 0, let(parts, in_blocks)).otherwise(empty)
