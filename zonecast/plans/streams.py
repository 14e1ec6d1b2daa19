"""Streaming and incremental jobs over the trip records of a data folder.

Each job keeps its checkpoint and output under the work folder, keyed by the
source folder, so rerunning a job resumes it: files already processed are
skipped and the result is the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import source_folder, table_path
from zonecast.plans.common import trips
from zonecast.schemas import (HOTSPOT_SCHEMA, MODEL_TABLE_COLUMNS, MODEL_TABLE_SCHEMA,
                              PANEL_COLUMNS, PANEL_SCHEMA, TRIP_SCHEMA)
from zonecast.sources.trips import wide
from zonecast.streaming import jobs
from zonecast.streaming.sources import trip_stream


def _out(spark: SparkSession, name: str, data_dir: str) -> str:
    return source_folder(spark, "streams", name, data_dir)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_trips_stream(spark, table_path(data_dir, "trip_records"), _out(spark, "clean_trips", data_dir))


def stream_zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = jobs.panel_stream(spark, table_path(data_dir, "trip_records"), _out(spark, "zone_hour_demand", data_dir))
    return spark.read.schema(PANEL_SCHEMA).parquet(sink.panel).select(*PANEL_COLUMNS)


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = jobs.panel_stream(spark, table_path(data_dir, "trip_records"), _out(spark, "hotspots", data_dir),
                             hotspot_table=True)
    return spark.read.schema(HOTSPOT_SCHEMA).parquet(sink.hotspots)


def stream_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = jobs.panel_stream(spark, table_path(data_dir, "trip_records"), _out(spark, "model_features", data_dir), feature_table=True)
    return spark.read.schema(MODEL_TABLE_SCHEMA).parquet(sink.features).select(
        *MODEL_TABLE_COLUMNS)


def stream_watermarked_hourly_demand(spark: SparkSession, data_dir: str,
                                     lateness: str = "1 hour") -> DataFrame:
    """Final hourly demand per zone; trips with far-off pickup dates go to a table beside it.

    Those of them with a possible date are counted in the result, but never move the watermark.

    All files that a run finds are one batch, so that their number and order do not matter.
    Trips of later runs whose hour is closed by then go to a table of late trips.
    """
    out = _out(spark, "watermarked_hourly_demand", data_dir)
    stream = trip_stream(spark, table_path(data_dir, "trip_records"), max_files_per_trigger=None)
    period = jobs.usual_period(trips(spark, data_dir))
    jobs._run(jobs.start_misdated_trips(stream, os.path.join(out, "misdated"),
                                        os.path.join(out, "misdated_checkpoint"), period))
    closed = jobs.closed_until(spark, os.path.join(out, "checkpoint"))
    jobs._run(jobs.start_late_trips(stream, os.path.join(out, "late"),
                                    os.path.join(out, "late_checkpoint"), period, closed))
    jobs._run(jobs.start_watermarked_demand(stream, os.path.join(out, "demand"),
                                            os.path.join(out, "checkpoint"), lateness, period))
    return jobs.with_outside_trips(spark.read.schema(PANEL_SCHEMA).parquet(os.path.join(out, "demand")),
                                   spark.read.schema(wide(TRIP_SCHEMA)).parquet(os.path.join(out, "misdated")))
