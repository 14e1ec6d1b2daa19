"""The zone-by-hour demand panel and its zero-filled hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.predicates import clean_trip_filter
from zonecast.functions.time import hour_floor
from zonecast.schemas import PANEL_COLUMNS


def zone_hour_demand(clean: DataFrame) -> DataFrame:
    """One row per (pickup_zone, pickup_hour) with at least one clean trip.

    ``demand_count`` counts the trips; the three averages are plain means.
    Spark plans this as a partial aggregate before the shuffle, so a busy zone
    contributes one row per zone-hour and map task, whatever its trip count.
    """
    return (clean.groupBy("pickup_zone", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("demand_count"),
                 F.avg("trip_distance").alias("avg_trip_distance"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("total_amount").alias("avg_total_amount"))
            .select(*PANEL_COLUMNS))


def zone_hour_sums(clean: DataFrame) -> DataFrame:
    """Additive form of the panel (counts and sums), for merging partial panels."""
    return (clean.groupBy("pickup_zone", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("demand_count"),
                 F.sum("trip_distance").alias("sum_trip_distance"),
                 F.sum("fare_amount").alias("sum_fare"),
                 F.sum("total_amount").alias("sum_total_amount")))


def sums_to_panel(sums: DataFrame) -> DataFrame:
    n = F.col("demand_count")
    return sums.select(
        "pickup_zone", "pickup_hour", "demand_count",
        (F.col("sum_trip_distance") / n).alias("avg_trip_distance"),
        (F.col("sum_fare") / n).alias("avg_fare"),
        (F.col("sum_total_amount") / n).alias("avg_total_amount"))


def fill_hourly_gaps(panel: DataFrame) -> DataFrame:
    """Every hour from each zone's first to its last panel hour; 0 where empty.

    Each panel row brings the empty hours up to the zone's next row with it, so
    the panel is read once and joined to nothing.
    """
    following = F.lead("pickup_hour").over(Window.partitionBy("pickup_zone").orderBy("pickup_hour"))
    hour = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(following - hour, F.col("pickup_hour"))
    return (panel.select("pickup_zone", F.col("pickup_hour").alias("own_hour"), "demand_count",
                         F.sequence("pickup_hour", until, hour).alias("hours"))
            .select("pickup_zone", "own_hour", "demand_count", F.explode("hours").alias("pickup_hour"))
            .select("pickup_zone", "pickup_hour",
                    F.when(F.col("pickup_hour") == F.col("own_hour"), F.col("demand_count"))
                    .otherwise(F.lit(0).cast("bigint")).alias("demand_count")))


def zone_hour_balance(trips: DataFrame) -> DataFrame:
    """Pickups and drop-offs of the clean trips per zone and hour, and their difference.

    A trip counts once where and when it begins and once where and when it ends;
    without an end time or end zone it counts as a pickup only. ``net_inflow`` is
    positive where more taxis become free than are taken.
    """
    def end(zone: str, time: str, pickups: int):
        return F.struct(F.col(zone).cast("int").alias("zone"), hour_floor(time).alias("zone_hour"),
                        F.lit(pickups).alias("pickup"))

    ends = trips.where(clean_trip_filter()).select(F.inline(F.array(
        end("PULocationID", "tpep_pickup_datetime", 1), end("DOLocationID", "tpep_dropoff_datetime", 0))))
    return (ends.where("zone is not null and zone_hour is not null").groupBy("zone", "zone_hour")
            .agg(F.count_if(F.col("pickup") == 1).alias("pickups"), F.count_if(F.col("pickup") == 0).alias("dropoffs"))
            .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups")))
