"""Calendar and per-zone history features of the demand panel.

History features count panel ROWS of a zone in pickup_hour order, not clock
hours: on the sparse panel ``lag_24`` is "24 active hours earlier". Running
them over the zero-filled series (``fill_hourly_gaps``) gives clock-hour
features instead. All features share one window specification, so Spark
plans one shuffle by zone, one sort and one Window operator; a zone's panel
holds at most one row per hour, so each window partition stays bounded by
the time span rather than by the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.time import day_of_week, is_weekend
from zonecast.schemas import MODEL_TABLE_COLUMNS

LAGS = (1, 2, 24, 168)
WARM_UP = 168


def calendar_features(df: DataFrame, ts: str = "pickup_hour") -> DataFrame:
    """hour, day, day_of_week (Monday 0), month, ISO weekofyear, is_weekend."""
    return df.withColumns({
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "day_of_week": day_of_week(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "weekofyear": F.weekofyear(ts).cast("int"),
        "is_weekend": is_weekend(ts),
    })


def history_features(df: DataFrame, key: str = "pickup_zone", order: str = "pickup_hour",
                     value: str = "demand_count", lags=LAGS, windows=(24, 168),
                     std_window: int = 24) -> DataFrame:
    """Lags, trailing means and the trailing sample std of ``value`` per ``key``.

    Rolling statistics exclude the current row and are null unless the whole
    window exists (the row's position exceeds the window length). They are
    differences of running totals, so a row costs the same whatever the window
    length; the totals are exact decimals, so nothing is lost in a difference.
    Adds ``_pos``, the 1-based position of the row.
    """
    w = Window.partitionBy(key).orderBy(order)
    v = F.col(value)
    exact = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(38,0)")
    square = F.col(value).cast("decimal(19,0)") * F.col(value).cast("decimal(18,0)")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.select("*", F.row_number().over(w).alias("_pos"), F.sum(exact(v)).over(so_far).cast("decimal(38,0)").alias("_sum"),
                       F.sum(exact(square)).over(so_far).cast("decimal(38,0)").alias("_squares"))
    before = lambda total, k: (F.lag(total, 1).over(w) - F.coalesce(F.lag(total, k + 1).over(w), F.lit(0))).cast("decimal(38,0)")
    cols = {f"lag_{k}": F.lag(v, k).over(w).cast("double") for k in lags}
    sums = {k: F.when(F.col("_pos") > k, before("_sum", k)) for k in {*windows, std_window}}
    for k in windows:
        cols[f"rolling_mean_{k}"] = sums[k].cast("double") / k
    k = std_window
    spread = k * F.when(F.col("_pos") > k, before("_squares", k)) - sums[k] * sums[k]
    cols[f"rolling_std_{k}"] = F.sqrt(spread.cast("double") / (k * (k - 1)))
    return staged.withColumns(cols).drop("_sum", "_squares")


def model_table(panel: DataFrame) -> DataFrame:
    """The panel with calendar and history features; each zone's first 168 rows dropped."""
    out = history_features(calendar_features(panel))
    return out.where(F.col("_pos") > WARM_UP).select(*MODEL_TABLE_COLUMNS)


TWO_STAGE_COLUMNS = (
    "pickup_zone", "pickup_hour", "demand_count", "avg_trip_distance", "avg_fare",
    "hour", "day_of_week", "month", "is_weekend",
    "lag_1", "lag_24", "rolling_mean_24", "rolling_mean_168", "rolling_std_24",
)


def model_table_two_stage(panel: DataFrame) -> DataFrame:
    """The report's variant: fewer columns, rows from each zone's 193rd on.

    The report first drops rows lacking 24-row history, then rows lacking
    168-row history over what is left; that keeps positions >= 24 + 168 + 1
    with the same values as ``model_table``.
    """
    out = history_features(calendar_features(panel), lags=(1, 24))
    return out.where(F.col("_pos") >= 24 + WARM_UP + 1).select(*TWO_STAGE_COLUMNS)


CLOCK_HOUR_COLUMNS = ("pickup_zone", "pickup_hour", "demand_count", "lag_1", "lag_2",
                      "lag_24", "lag_168", "rolling_mean_24", "rolling_mean_168",
                      "rolling_std_24")


def clock_hour_features(filled: DataFrame) -> DataFrame:
    """History features over a zero-filled hourly series (rows = clock hours).

    Keeps the hours at least 168 hours after each zone's first hour.
    """
    out = history_features(filled)
    return out.where(F.col("_pos") > WARM_UP).select(*CLOCK_HOUR_COLUMNS)

