"""Trip cleaning: the kept rows, the quarantined rows and a per-rule count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.predicates import clean_trip_condition, clean_trip_filter, rule_flags
from zonecast.functions.time import hour_floor
from zonecast.schemas import TRIP_SCHEMA, USED_TRIP_COLUMNS
from zonecast.sources.trips import conform

USED_TRIP_SCHEMA = T.StructType([TRIP_SCHEMA[name] for name in USED_TRIP_COLUMNS])
CLEAN_TRIP_SCHEMA = T.StructType([*USED_TRIP_SCHEMA.fields, T.StructField("pickup_zone", T.IntegerType()),
                                  T.StructField("pickup_hour", T.TimestampNTZType())])
CLEAN_TRIP_COLUMNS = tuple(CLEAN_TRIP_SCHEMA.fieldNames())


def clean_trips(trips: DataFrame) -> DataFrame:
    """Keep the five used columns of the rows that pass every rule.

    Adds ``pickup_zone`` (the pickup location id) and ``pickup_hour`` (pickup
    wall-clock time truncated to the hour). There is no date-range, zone or
    drop-off check, and repeated rows are kept as often as they occur. The
    columns have their declared types, whatever widths the trip files use.
    """
    return (conform(trips.where(clean_trip_filter()), USED_TRIP_SCHEMA)
            .withColumns({
                "pickup_zone": F.col("PULocationID"),
                "pickup_hour": hour_floor("tpep_pickup_datetime"),
            }))


def quarantined_trips(trips: DataFrame) -> DataFrame:
    """Every row the cleaning drops, unchanged and with all its columns."""
    return trips.where(~clean_trip_condition())


def cleaning_rejects_summary(trips: DataFrame) -> DataFrame:
    """Rows in, rows kept, and per rule the rows failing it (one pass)."""
    flags = rule_flags()
    aggs = [F.count(F.lit(1)).alias("input"),
            F.count(F.when(clean_trip_condition(), 1)).alias("kept")]
    aggs += [F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()]
    wide = trips.select(*sorted({"tpep_pickup_datetime", "PULocationID", "trip_distance",
                                 "fare_amount", "total_amount"})).agg(*aggs)
    names = ["input", "kept", *flags]
    return wide.unpivot([], names, "outcome", "n_rows").select(
        "outcome", F.col("n_rows").cast("bigint"))
