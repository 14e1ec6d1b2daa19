"""Shared building blocks of the composed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import table_path, work_dir
from zonecast.operators.cleaning import clean_trips
from zonecast.operators.features import model_table
from zonecast.operators.panel import zone_hour_demand
from zonecast.sources.trips import read_trips, read_zone_lookup, read_zone_studies


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "trip_records"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zone_lookup(spark, table_path(data_dir, "taxi_zones"))


def studies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zone_studies(spark, table_path(data_dir, "zone_studies"))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone-hour demand panel of the trip records, as a lazy plan."""
    return zone_hour_demand(clean_trips(trips(spark, data_dir)))


def model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table(panel(spark, data_dir))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and cut its lineage.

    Jobs that use the panel or model table in several actions call this so
    the trips are scanned and aggregated once; the checkpoint is reliable
    storage, so a lost executor does not force a rescan either.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(panel(spark, data_dir))


def materialized_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(model_table(materialized_panel(spark, data_dir)))
