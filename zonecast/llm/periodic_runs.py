"""Runs: stretches of a text in which a passage repeats back to back, as in looping model output.

In a run of period q, words q apart are the same. Runs are found with the suffix automaton of
the text. Its suffix links form a tree in which the way from the state of a prefix to the root
holds all endings of that prefix. The prefixes are visited in order of their length; a visit is
the access operation of a link-cut tree, which gives the whole way one colour: the number of the
word just appended. The colours it replaces tell where each ending occurred last. An ending of
l words that last occurred d <= l words earlier makes a square of period d, and the stretch of
l + d words is a run if the next word breaks the period.

Most texts never reach the automaton. All words of a run lie in sequences of half the least
length of a run that occur twice in the text, so only stretches covered by such sequences can
hold one. They are found by hashes of whole batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.llm.columns import unused_name
from zonecast.llm.text_arrays import mix, shingle_hashes, text_blocks, word_hashes

MIN_WORDS = 12
RUN_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
FOUND_TYPE = T.StructType([T.StructField("runs", T.ArrayType(RUN_TYPE)), T.StructField("collapsed", T.StringType())])
Run = tuple[int, int, int]


def suffix_automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix; 0 is the start."""
    steps: list[dict] = [{}]
    link, length, prefixes = [0], [0], []
    last = 0
    for i, word in enumerate(words):
        state = len(steps)
        steps.append({})
        length.append(i + 1)
        link.append(0)
        at = last
        step = steps[at]
        while word not in step:
            step[word] = state
            if not at:
                break
            at = link[at]
            step = steps[at]
        else:
            target = step[word]
            if length[target] != length[at] + 1:
                twin = len(steps)
                steps.append(steps[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                old, link[target] = target, twin
                while step.get(word) == old:
                    step[word] = twin
                    if not at:
                        break
                    at = link[at]
                    step = steps[at]
                target = twin
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


def _to_top(x: int, up: list[int], near: list[int], far: list[int]) -> int:
    """Splay ``x`` to the top of its tree; returns the node that was there."""
    top, p = x, up[x]
    while near[p] == x or far[p] == x:
        g = up[p]
        if near[g] == p or far[g] == p:
            top, above = g, up[g]
            if near[g] == p:
                if near[p] == x:
                    a, b = far[x], far[p]
                    near[p], near[g] = a, b
                    up[a], up[b] = p, g
                    far[p], far[x] = g, p
                    up[g], up[p] = p, x
                else:
                    a, b = near[x], far[x]
                    far[p], near[g] = a, b
                    up[a], up[b] = p, g
                    near[x], far[x] = p, g
                    up[p] = up[g] = x
            elif far[p] == x:
                a, b = near[x], near[p]
                far[p], far[g] = a, b
                up[a], up[b] = p, g
                near[p], near[x] = g, p
                up[g], up[p] = p, x
            else:
                a, b = far[x], near[x]
                near[p], far[g] = a, b
                up[a], up[b] = p, g
                far[x], near[x] = p, g
                up[p] = up[g] = x
            if near[above] == g:
                near[above] = x
            elif far[above] == g:
                far[above] = x
        else:
            top, above = p, g
            if near[p] == x:
                a = near[p] = far[x]
                far[x] = p
            else:
                a = far[p] = near[x]
                near[x] = p
            up[a], up[p] = p, x
        up[x] = p = above
    return top


def find_runs(words: Sequence, min_words: int = MIN_WORDS) -> list[Run]:
    """(start, length, period) of every run of at least ``min_words`` words and two periods.

    The period is the smallest of the stretch, and no neighbouring word extends a run.
    """
    up, length, prefixes = suffix_automaton(words)
    # The states of one colour on a way to the root are a splay tree: ``near`` leads to states
    # nearer the root, ``far`` to farther ones. Above its top is the state that the way goes on
    # with. State 0 stands for none; it has no tree, so what is written to it is never read.
    near, far = [0] * len(up), [0] * len(up)
    near[0] = far[0] = -1
    colour = [-1] * len(up)
    runs: list[Run] = []
    end = len(words)
    for i, state in enumerate(prefixes):
        below, x = state, up[state]
        while x:
            before = colour[_to_top(x, up, near, far)]
            if before >= 0:
                period, size = i - before, length[x]
                if (period <= size and period + size >= min_words
                        and (i + 1 == end or words[i + 1] != words[i + 1 - period])):
                    runs.append((i + 1 - period - size, period + size, period))
            colour[far[x]] = before
            far[x] = below
            below, x = x, up[x]
        colour[below] = i
    return runs


def _stretches(data: np.ndarray, offsets: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end word) of the stretches of a block of texts that may hold runs."""
    size = (min_words + 1) // 2
    words, word_at = word_hashes(data, offsets)
    shingles, shingle_at = shingle_hashes(words, word_at, size)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(shingle_at))
    first = np.arange(len(shingles)) - shingle_at[text] + word_at[text]
    keys = shingles ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    covered[first[twice]] += 1
    covered[first[twice] + size] -= 1
    inside = np.cumsum(covered) > 0
    cut = inside[1:] != inside[:-1]
    bounds = np.unique(np.concatenate([np.flatnonzero(cut) + 1, word_at]))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= min_words and inside[a]:
            t = int(np.searchsorted(word_at, a, side="right")) - 1
            yield t, a - int(word_at[t]), b - int(word_at[t])


def collapse(words: list, runs: list[Run]) -> list:
    """The words without those that a run repeats: of each run the first period stays."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[k] for k in np.flatnonzero(keep).tolist()]


def text_runs(texts: pa.Array, min_words: int = MIN_WORDS) -> pa.Array:
    """Runs by start and period, and the collapsed text, of every text."""
    counts, found, collapsed = [0], [], []
    for data, offsets in text_blocks(texts):
        places: dict[int, list[tuple[int, int]]] = {}
        for text, a, b in _stretches(data, offsets, min_words):
            places.setdefault(text, []).append((a, b))
        held = data.tobytes()
        for text, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words = held[a:b].split()
            runs = []
            for first, last in places.get(text, ()):
                part = words[first:last]
                number = {word: k for k, word in enumerate(part)}
                runs += [(first + start, length, period) for start, length, period
                         in find_runs([number[word] for word in part], min_words)]
            if runs:
                runs.sort(key=lambda run: (run[0], run[2]))
                words = collapse(words, runs)
                found += runs
            counts.append(len(found))
            collapsed.append(b" ".join(words))
    columns = np.array(found, np.int64).reshape(-1, 3).T
    runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), runs), pa.array(collapsed, pa.string())],
        ["runs", "collapsed"])


@F.arrow_udf(FOUND_TYPE)
def _found(texts: pa.Array) -> pa.Array:
    return text_runs(texts)


def add_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs",
             collapsed_col: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of its texts and the texts without what the runs repeat.

    A word is a sequence of characters other than ASCII white space, and words are told apart by
    case. Runs have a start (number of the word, from 0), a length and a period, in words, and
    come by start and period. In the collapsed text, one space stands between words. Null, empty
    and blank texts have no runs and collapse to the empty text. Repeated rows are kept; columns
    named as ``runs_col`` and ``collapsed_col`` are replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (runs_col.lower(), collapsed_col.lower())]
    # one column for both results, so that texts are searched once
    found = unused_name(docs, "found")
    return docs.select(*others, _found(F.col(text_col)).alias(found)).select(
        *others, F.col(f"{found}.runs").alias(runs_col), F.col(f"{found}.collapsed").alias(collapsed_col))


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its runs in numbers, the longest one, and digests.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    ``exponent_milli`` tells how often it repeats its period, in thousandths. ``runs_sha256`` is
    the digest of a line ``start,length,period`` for each run.
    """
    found = add_runs(docs.select(id_col, text_col), text_col)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"], (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
