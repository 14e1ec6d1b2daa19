"""The exploratory report: its pseudo-event test and the end-to-end run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_INTERVENTION, DEFAULT_TRAIN_CUTOFF, run_folder
from zonecast.models import clustering, did, forecast, trees
from zonecast.operators import (cleaning, panel as panel_ops, profiling, rankings, splits,
                                zone_profiles)
from zonecast.operators.features import model_table_two_stage
from zonecast.plans import common
from zonecast.plans.causal import TERM_COLUMNS
from zonecast.plans.leaderboards import report_leaderboard
from zonecast.plans.modeling import fit_tree_models, split_model_table
from zonecast.schemas import REPORT_TREE_FEATURES
from zonecast.sources.tables import write_table


def top_three_did(table: DataFrame, start: str = DEFAULT_INTERVENTION) -> DataFrame:
    """DiD for the three busiest zones of ``table``; no rows if a group is empty."""
    treated = [int(r["pickup_zone"]) for r in rankings.top_zones(table, 3).collect()]
    fit = did.fit_studies(did.study_cells(table, did.one_study(table.sparkSession, treated, start)))
    return fit.where((F.col("status") == "ok") & F.col("term").isNotNull()).select(*TERM_COLUMNS)


def report_did_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_three_did(common.materialize(model_table_two_stage(common.panel(spark, data_dir))))


def top_zone_forecast(table: DataFrame) -> DataFrame:
    """Actual demand of the busiest zone beside its seasonal forecast, for every test hour."""
    top = rankings.top_zones(table, 1).select("pickup_zone")
    return forecast.seasonal_by_zone(table.join(F.broadcast(top), "pickup_zone")).select(
        "pickup_zone", "pickup_hour", "demand_count", F.col("yhat").alias("forecast"))


def report_top_zone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_zone_forecast(common.materialize(model_table_two_stage(common.panel(spark, data_dir))))


def notebook_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every step of the exploratory report and write each table it shows.

    Returns an index of the written tables: name, row count and path.
    """
    out = run_folder(spark, "demand-report")
    raw = common.trips(spark, data_dir)
    panel_path = f"{out}/zone_hour_demand"
    write_table(panel_ops.zone_hour_demand(cleaning.clean_trips(raw)), panel_path)
    panel = spark.read.parquet(panel_path)
    trimmed_path = f"{out}/model_data_two_stage"
    write_table(model_table_two_stage(panel), trimmed_path)
    trimmed = spark.read.parquet(trimmed_path)
    train, test = split_model_table(trimmed, DEFAULT_TRAIN_CUTOFF)
    forest = fit_tree_models(train, REPORT_TREE_FEATURES, names=("random_forest",),
                             random_forest={"maxDepth": 30})["random_forest"]
    rows = (trees.feature_importance(forest, REPORT_TREE_FEATURES) if forest is not None
            else [(f, None, r + 1) for r, f in enumerate(sorted(REPORT_TREE_FEATURES))])
    importance = spark.createDataFrame(rows, "feature string, importance double, rank int")
    top = rankings.top_zones(trimmed, 1).select("pickup_zone")
    actual = (trees.score({"random_forest": forest}, test.join(F.broadcast(top), "pickup_zone"))
              .orderBy("pickup_hour").limit(100)
              .select("pickup_hour", "pickup_zone", "demand_count",
                      F.col("rf_pred").alias("prediction")))
    compact = zone_profiles.zone_profile_compact(trimmed)
    clusters = clustering.cluster_profiles(compact, zone_profiles.COMPACT_FEATURES, 4)
    tables = {
        "column_profile": profiling.column_profile(raw),
        "describe_trips": profiling.describe(raw, exact=True),
        "demand_over_time": rankings.demand_over_time(panel),
        "hour_of_day_profile": rankings.hour_of_day_profile(panel),
        "top_zones_20": rankings.top_zones(panel, 20),
        "table_shape": profiling.table_shape(raw, splits.split_label(trimmed).select("split")),
        "zone_totals": rankings.zone_totals(trimmed),
        "feature_importance": importance,
        "actual_vs_predicted": actual,
        "top_zone_forecast": top_zone_forecast(trimmed),
        "leaderboard": report_leaderboard(spark, data_dir),
        "zone_profile_compact": compact,
        "zone_clusters": clusters,
        "cluster_summary": clusters.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n_zones"),
            *[F.avg(c).alias(c) for c in zone_profiles.COMPACT_FEATURES]),
        "hotspots": rankings.hotspots(trimmed, 20),
        "did_top_three": top_three_did(trimmed),
    }
    index = [("zone_hour_demand", spark.read.parquet(panel_path).count(), panel_path),
             ("model_data_two_stage", trimmed.count(), trimmed_path)]
    for name, df in tables.items():
        path = f"{out}/{name}"
        write_table(df, path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "table_name string, n_rows bigint, path string")
