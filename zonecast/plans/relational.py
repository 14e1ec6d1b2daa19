"""Relational jobs over the trip records: panel, features, rankings, profiles.

Each job takes (spark, data_dir) and returns a DataFrame. The DuckDB
statements in ``relational_sql`` state the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_INTERVENTION, DEFAULT_TRAIN_CUTOFF, DEFAULT_TREATED_ZONES
from zonecast.config import source_folder, table_path
from zonecast.models.did import did_design as _did_design
from zonecast.operators import cleaning, features, metrics, panel as panel_ops
from zonecast.operators import profiling, rankings, splits, zone_profiles
from zonecast.plans import common
from zonecast.schemas import MODEL_TABLE_COLUMNS
from zonecast.sources.tables import publish
from zonecast.sources.trips import combined_trips, read_trips


def build_panel_table(spark: SparkSession, trip_paths, panel_path: str) -> DataFrame:
    """Read trips with the declared schema, clean, aggregate, publish the panel table.

    The schema check runs before any job starts, so a missing or uncastable
    used column fails the run before anything is written.
    """
    trips = read_trips(spark, trip_paths)
    return publish(panel_ops.zone_hour_demand(cleaning.clean_trips(trips)), panel_path)


def build_model_table(spark: SparkSession, trip_paths, panel_path: str,
                      model_path: str) -> DataFrame:
    """Write the panel, then the model table computed from the written panel."""
    written = build_panel_table(spark, trip_paths, panel_path)
    return publish(features.model_table(written), model_path).select(*MODEL_TABLE_COLUMNS)


def ingest_trip_files(spark: SparkSession, trip_paths, clean_path: str,
                      quarantine_path: str) -> DataFrame:
    """Clean trips partitioned by pickup date, dropped rows to a quarantine folder.

    Both are published as new versions of their tables, so a rerun after a stop
    leaves neither partial nor doubled output.
    """
    trips = read_trips(spark, trip_paths)
    clean = cleaning.clean_trips(trips).withColumn("pickup_date", F.to_date("pickup_hour"))
    publish(cleaning.quarantined_trips(trips), quarantine_path)
    return publish(clean, clean_path, "pickup_date").select(*cleaning.CLEAN_TRIP_COLUMNS)


# ---- jobs of (spark, data_dir) -------------------------------------------

def trips_to_zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel_table(spark, table_path(data_dir, "trip_records"),
                             source_folder(spark, "tables", "zone_hour_demand", data_dir))


def build_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_model_table(spark, table_path(data_dir, "trip_records"),
                             source_folder(spark, "tables", "zone_hour_demand", data_dir),
                             source_folder(spark, "tables", "model_data", data_dir))


def ingest_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_trip_files(spark, table_path(data_dir, "trip_records"),
                             source_folder(spark, "tables", "clean_trips", data_dir),
                             source_folder(spark, "tables", "quarantined_trips", data_dir))


def combine_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month's trips and the reports of the week after as one table, and the panel over it.

    The two differ in column types, spelling and columns. No row is cleaned, merged or dropped;
    the demand panel over all of them is published beside the trips.
    """
    paths = [table_path(data_dir, name) for name in ("trip_records", "trip_feed")]
    trips = publish(combined_trips(spark, paths), source_folder(spark, "tables", "combined_trips", data_dir))
    publish(panel_ops.zone_hour_demand(cleaning.clean_trips(trips)),
            source_folder(spark, "tables", "combined_zone_hour_demand", data_dir))
    return trips


def cleaning_rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_rejects_summary(common.trips(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    split = splits.split_label(common.model_data(spark, data_dir), DEFAULT_TRAIN_CUTOFF)
    return profiling.table_shape(combined_trips(spark, table_path(data_dir, "trip_records")), split.select("split"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(data_dir, "trip_records"))
    return profiling.column_profile(raw)


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(spark.read.parquet(table_path(data_dir, "trip_records")), exact=True)


def describe_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(spark.read.parquet(table_path(data_dir, "trip_records")), exact=False)


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unknown_zone_trips(common.trips(spark, data_dir), common.zones(spark, data_dir))


def demand_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.demand_over_time(common.panel(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.hour_of_day_profile(common.panel(spark, data_dir))


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.zone_totals(common.panel(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_zones(common.panel(spark, data_dir), 10)


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.hotspots(common.panel(spark, data_dir), 20)


def ordered_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.ordered_head(common.panel(spark, data_dir), 100)


def zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.zone_series(common.panel(spark, data_dir), 132)


def top_zone_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_zone_cohort(common.panel(spark, data_dir), 3)


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.fill_hourly_gaps(common.panel(spark, data_dir))


def clock_hour_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = panel_ops.fill_hourly_gaps(common.panel(spark, data_dir))
    return features.clock_hour_features(filled)


def fraction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    series = common.panel(spark, data_dir).select("pickup_zone", "pickup_hour", "demand_count")
    return splits.fraction_split(series, 0.8)


def model_data_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.model_table_two_stage(common.panel(spark, data_dir))


def zone_profile_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_profiles.zone_profile_compact(model_data_two_stage(spark, data_dir))


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.time_split_summary(common.model_data(spark, data_dir), DEFAULT_TRAIN_CUTOFF)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.training_frame(common.model_data(spark, data_dir), DEFAULT_TRAIN_CUTOFF)


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = splits.time_split(common.model_data(spark, data_dir), DEFAULT_TRAIN_CUTOFF)
    return metrics.error_metrics(test, {"lag_1": "lag_1", "lag_24": "lag_24"})


def naive_metrics_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = splits.time_split(common.model_data(spark, data_dir), DEFAULT_TRAIN_CUTOFF)
    return metrics.error_metrics(test, {"lag_1": "lag_1", "lag_24": "lag_24"},
                                 by=["pickup_zone"]).select(
        "pickup_zone", "model", "mae", "rmse", "n_test")


def borough_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.borough_hour_demand(common.panel(spark, data_dir), common.zones(spark, data_dir))


def zone_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where free taxis gather and where they run short, hour by hour."""
    return panel_ops.zone_hour_balance(common.trips(spark, data_dir))


def event_day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of January 2024 that may be events worth a causal study."""
    return zone_profiles.event_day_scan(common.panel(spark, data_dir), "2024-01-01", "2024-01-31")


def named_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.named_top_zones(common.panel(spark, data_dir), common.zones(spark, data_dir), 10)


def did_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return _did_design(common.panel(spark, data_dir), DEFAULT_TREATED_ZONES,
                       DEFAULT_INTERVENTION)

