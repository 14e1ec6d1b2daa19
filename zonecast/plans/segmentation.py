"""Zone segmentation jobs: profiles, k-means clusters and cluster summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import source_folder
from zonecast.models import clustering
from zonecast.operators import rankings, zone_profiles
from zonecast.operators.features import model_table_two_stage
from zonecast.plans import common
from zonecast.sources.tables import publish

SEGMENT_COLUMNS = ("pickup_zone",) + zone_profiles.PROFILE_FEATURES + ("cluster",)
COMPACT_COLUMNS = ("pickup_zone",) + zone_profiles.COMPACT_FEATURES + ("cluster",)


def segment_zones(panel: DataFrame, k: int = 4) -> DataFrame:
    profile = zone_profiles.zone_profile(panel)
    return clustering.cluster_profiles(profile, zone_profiles.PROFILE_FEATURES, k).select(
        *SEGMENT_COLUMNS)


def summarize_clusters(segments: DataFrame) -> DataFrame:
    return segments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_zones"),
        *[F.avg(c).alias(c) for c in zone_profiles.PROFILE_FEATURES])


def zone_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustered zone profiles; the hotspot ranking is written beside them."""
    panel = common.materialized_panel(spark, data_dir)
    publish(rankings.hotspots(panel, 20), source_folder(spark, "tables", "hotspots", data_dir))
    return publish(segment_zones(panel), source_folder(spark, "tables", "zone_segments", data_dir)).select(*SEGMENT_COLUMNS)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: zone count and mean unscaled profile, from one written segmentation."""
    return summarize_clusters(zone_segmentation(spark, data_dir))


def cluster_count_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = zone_profiles.zone_profile(common.panel(spark, data_dir))
    rows = clustering.cost_scan(profile, zone_profiles.PROFILE_FEATURES, range(2, 9))
    return spark.createDataFrame(rows, "k int, n_zones bigint, cost double, smallest_cluster bigint")


def zone_clusters_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_table_two_stage(common.panel(spark, data_dir))
    profile = zone_profiles.zone_profile_compact(rows)
    return clustering.cluster_profiles(profile, zone_profiles.COMPACT_FEATURES, 4).select(
        *COMPACT_COLUMNS)
