"""Zone rankings and demand summaries over the panel.

Top-k queries sort by the measure and break ties on ascending zone, so the
order is total. Spark plans ``orderBy(...).limit(k)`` as a per-partition
top-k followed by a merge of k rows per partition (TakeOrderedAndProject);
the rank column is then numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_FORECAST_ZONE


def _ranked(df: DataFrame, measure: str, k: int) -> DataFrame:
    order = [F.col(measure).desc(), F.col("pickup_zone").asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def zone_totals(panel: DataFrame) -> DataFrame:
    """Clean trips (all dates) and active hours per pickup zone."""
    return panel.groupBy("pickup_zone").agg(
        F.sum("demand_count").cast("bigint").alias("total_demand"),
        F.count(F.lit(1)).alias("active_hours"))


def top_zones(panel: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with the most clean trips, ranked 1..k."""
    return _ranked(zone_totals(panel), "total_demand", k).select(
        "rank", "pickup_zone", "total_demand")


def hotspots(panel: DataFrame, top_n: int = 20) -> DataFrame:
    """The top_n zones by mean demand per active hour (empty hours excluded)."""
    means = panel.groupBy("pickup_zone").agg(F.avg("demand_count").alias("avg_hourly_demand"))
    return _ranked(means, "avg_hourly_demand", top_n).select(
        "rank", "pickup_zone", "avg_hourly_demand")


def demand_over_time(panel: DataFrame) -> DataFrame:
    """Clean trips per pickup hour over all zones; hours without trips absent."""
    return panel.groupBy("pickup_hour").agg(
        F.sum("demand_count").cast("bigint").alias("demand_count"))


def hour_of_day_profile(panel: DataFrame) -> DataFrame:
    """Mean zone-hour demand per hour of day, each active zone-hour weighing one."""
    return (panel.groupBy(F.hour("pickup_hour").cast("int").alias("hour"))
            .agg(F.avg("demand_count").alias("avg_demand"),
                 F.count(F.lit(1)).alias("n_rows")))


def ordered_head(panel: DataFrame, n: int = 100) -> DataFrame:
    """The first n panel rows in (pickup_zone, pickup_hour) order."""
    return panel.orderBy("pickup_zone", "pickup_hour").limit(n)


def top_zone_cohort(panel: DataFrame, k: int = 3) -> DataFrame:
    """Panel rows of the k busiest zones, tagged with their rank.

    The ranking holds exactly k rows, so broadcasting it is safe at any scale.
    """
    ranks = top_zones(panel, k).select("pickup_zone", F.col("rank").alias("zone_rank"))
    return (panel.join(F.broadcast(ranks), "pickup_zone")
            .select("pickup_zone", "pickup_hour", "zone_rank", "demand_count"))


def zone_series(panel: DataFrame, zone: int = DEFAULT_FORECAST_ZONE) -> DataFrame:
    """One zone's sparse hourly series in time order."""
    return (panel.where(F.col("pickup_zone") == F.lit(zone))
            .select("pickup_zone", "pickup_hour", "demand_count")
            .orderBy("pickup_hour"))


def _zone_names(zones: DataFrame) -> DataFrame:
    """Lookup names with surrounding spaces removed; missing names become 'Unknown'."""
    name = lambda c: F.trim(F.col(c))
    clean = lambda c: F.when(~name(c).isin("", "N/A"), name(c)).otherwise("Unknown")
    return zones.select(F.col("LocationID").cast("int").alias("pickup_zone"),
                        clean("Borough").alias("borough"), clean("Zone").alias("zone_name"))


def borough_hour_demand(panel: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips per borough and pickup hour; ids missing from the lookup count as Unknown.

    The panel is joined to the fixed zone lookup (Spark broadcasts it when its
    size is under the broadcast threshold) and summed per borough and hour.
    """
    named = panel.join(_zone_names(zones), "pickup_zone", "left")
    return (named.groupBy(F.coalesce("borough", F.lit("Unknown")).alias("borough"), "pickup_hour")
            .agg(F.sum("demand_count").cast("bigint").alias("demand_count")))


def named_top_zones(panel: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest zones with their borough and zone name from the lookup.

    The ranking holds exactly k rows, so it is the broadcast side; the lookup
    streams past it in a right outer join that keeps every ranked zone.
    """
    top = top_zones(panel, k)
    return (_zone_names(zones).join(F.broadcast(top), "pickup_zone", "right")
            .select("rank", "pickup_zone",
                    F.coalesce("borough", F.lit("Unknown")).alias("borough"),
                    F.coalesce("zone_name", F.lit("Unknown")).alias("zone_name"),
                    "total_demand"))
