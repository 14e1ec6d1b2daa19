"""The cleaning rule of the demand panel, as column predicates.

A trip is kept when its pickup time and pickup zone are present and its
distance, fare and total are each present, not NaN and not negative (zero
passes). NaN compares greater than every number in Spark, so the NaN test is
explicit; the comparison stays separate so Parquet can still use it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_COLUMNS = ("trip_distance", "fare_amount", "total_amount")


def valid_amount(c: str) -> Column:
    """True when ``c`` is not null, not NaN and >= 0; never null itself."""
    col = F.col(c)
    return F.coalesce((col >= 0) & ~F.isnan(col), F.lit(False))


def rule_flags() -> dict[str, Column]:
    """One boolean per cleaning rule, true when the row FAILS that rule."""
    return {
        "null_pickup_time": F.col("tpep_pickup_datetime").isNull(),
        "null_pickup_zone": F.col("PULocationID").isNull(),
        "bad_trip_distance": ~valid_amount("trip_distance"),
        "bad_fare_amount": ~valid_amount("fare_amount"),
        "bad_total_amount": ~valid_amount("total_amount"),
    }


def clean_trip_filter() -> Column:
    """The cleaning rule as a plain conjunction, for ``where``.

    Null counts as failing in a filter, so no null guard is needed, and each
    conjunct stays visible to Parquet filter pushdown.
    """
    conds = [F.col("tpep_pickup_datetime").isNotNull(), F.col("PULocationID").isNotNull()]
    conds += [(F.col(c) >= 0) & ~F.isnan(F.col(c)) for c in AMOUNT_COLUMNS]
    return reduce(lambda a, b: a & b, conds)


def clean_trip_condition() -> Column:
    """True for rows that pass every cleaning rule, false otherwise (never null)."""
    return F.coalesce(clean_trip_filter(), F.lit(False))
