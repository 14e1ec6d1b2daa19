"""Streaming jobs: clean-trip ingestion, the live panel and what derives from it.

Every query keeps its progress and state in a checkpoint folder, so a stop
and restart neither loses nor repeats rows. Sinks are either Spark's file
sink (exactly once through its commit log) or a foreachBatch merge that is
idempotent per micro-batch: the stateful aggregate emits the full running
totals of every changed zone-hour, and the merge replaces those rows, so a
replayed batch writes the same values again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.predicates import clean_trip_filter
from zonecast.functions.time import ntz, wallclock_micros
from zonecast.operators.cleaning import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, clean_trips, quarantined_trips
from zonecast.operators.features import model_table
from zonecast.operators.panel import sums_to_panel, zone_hour_demand
from zonecast.operators.rankings import hotspots
from zonecast.schemas import PANEL_COLUMNS
from zonecast.sources.tables import table_exists

FIRST_PICKUP = "2009-01-01"  # the published taxi trip records begin here


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# ---- clean trips and quarantine --------------------------------------------

def start_clean_trips(stream: DataFrame, clean_path: str, quarantine_path: str,
                      checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Two file-sink queries: clean rows by pickup date, dropped rows unchanged."""
    clean = clean_trips(stream).withColumn("pickup_date", F.to_date("pickup_hour"))
    w1 = (clean.writeStream.format("parquet").partitionBy("pickup_date")
          .option("checkpointLocation", os.path.join(checkpoint, "clean")))
    w2 = (quarantined_trips(stream).writeStream.format("parquet")
          .option("checkpointLocation", os.path.join(checkpoint, "quarantine")))
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    return [w1.start(clean_path), w2.start(quarantine_path)]


def clean_trips_stream(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    from zonecast.streaming.sources import trip_stream
    stream = trip_stream(spark, folder, glob, max_files_per_trigger)
    for q in start_clean_trips(stream, os.path.join(out, "clean"),
                               os.path.join(out, "quarantine"), os.path.join(out, "checkpoints")):
        _run(q)
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(os.path.join(out, "clean")).select(*CLEAN_TRIP_COLUMNS)


# ---- the live panel ----------------------------------------------------------

def running_sums(stream: DataFrame) -> DataFrame:
    """Stateful per zone-hour count and sums of the clean trips (no watermark)."""
    return (clean_trips(stream).groupBy("pickup_zone", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("demand_count"),
                 F.sum("trip_distance").alias("sum_trip_distance"),
                 F.sum("fare_amount").alias("sum_fare"),
                 F.sum("total_amount").alias("sum_total_amount")))


def merge_changed_rows(batch: DataFrame, table: str, keys: list[str], partition: str,
                       staging_root: str, epoch: int) -> DataFrame:
    """Replace the rows of ``batch`` (by key) in a partitioned table, in place.

    Only partitions holding changed keys are rewritten: old rows of those
    partitions without a changed key are kept, changed keys get the batch
    rows. The result is staged under the query and epoch first, so the table is
    never read and overwritten by one job. A replayed epoch publishes a finished
    staging again and does not look at the table, which a stop may have left
    without some of its rows.
    """
    spark = batch.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    staging = os.path.join(staging_root, query, f"epoch={epoch}")
    finished = f"{staging}-finished"
    if not table_exists(spark, finished):
        _stage_changed_rows(batch, table, keys, partition, staging)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(finished)
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table))
    return batch


def _stage_changed_rows(batch: DataFrame, table: str, keys: list[str], partition: str, staging: str) -> None:
    """Write what the partitions with changed keys shall hold."""
    spark = batch.sparkSession
    parts = [r[0] for r in batch.select(partition).distinct().collect()]
    merged = batch
    if table_exists(spark, table) and parts:
        old = spark.read.parquet(table).where(F.col(partition).isin(*parts))
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    merged.write.mode("overwrite").parquet(staging)


class PanelSink:
    """foreachBatch sink keeping the panel table, plus optional derived tables."""

    def __init__(self, root: str, with_hotspots: bool = False, with_features: bool = False):
        self.root = root
        self.panel = os.path.join(root, "panel")
        self.hotspots = os.path.join(root, "hotspots")
        self.features = os.path.join(root, "model_table")
        self.with_hotspots = with_hotspots
        self.with_features = with_features

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        changed = (sums_to_panel(batch).withColumn("pickup_date", F.to_date("pickup_hour"))
                   .persist())
        if changed.isEmpty():
            changed.unpersist()
            return
        merge_changed_rows(changed, self.panel, ["pickup_zone", "pickup_hour"], "pickup_date",
                           os.path.join(self.root, "staging", "panel"), epoch)
        panel = spark.read.parquet(self.panel).select(*PANEL_COLUMNS)
        if self.with_hotspots:
            hotspots(panel, 20).write.mode("overwrite").parquet(self.hotspots)
        if self.with_features:
            zones = [r[0] for r in changed.select("pickup_zone").distinct().collect()]
            rows = model_table(panel.where(F.col("pickup_zone").isin(*zones)))
            staging = os.path.join(self.root, "staging", "features", f"epoch={epoch}")
            rows.write.mode("overwrite").parquet(staging)
            (spark.read.parquet(staging).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("pickup_zone")
             .parquet(self.features))
        changed.unpersist()


def start_panel_stream(stream: DataFrame, sink: PanelSink, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    w = (running_sums(stream).writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def panel_stream(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                 max_files_per_trigger: int = 1000, hotspot_table: bool = False,
                 feature_table: bool = False) -> PanelSink:
    """Process every trip file now in ``folder`` (resuming from the checkpoint)."""
    from zonecast.streaming.sources import trip_stream
    sink = PanelSink(out, hotspot_table, feature_table)
    stream = trip_stream(spark, folder, glob, max_files_per_trigger)
    _run(start_panel_stream(stream, sink, os.path.join(out, "checkpoint")))
    return sink


# ---- watermarked hourly demand -------------------------------------------------

def event_time(ts: str):
    """A TIMESTAMP carrying the wall-clock value as UTC, for watermarks."""
    return F.timestamp_micros(wallclock_micros(ts))


def usual_period(trips: DataFrame) -> tuple[int, int] | None:
    """First and last plausible pickup of ``trips``, in microseconds; None without trips.

    The middle 98% of the clean trips, widened at both ends by a twentieth of its length, so
    that a few clocks set to another year do not count.
    """
    ends = clean_trips(trips).agg(F.percentile_approx(
        wallclock_micros("tpep_pickup_datetime"), [0.01, 0.99], 10_000)).first()[0]
    if not ends:
        return None
    margin = (ends[1] - ends[0]) // 20 + 3_600_000_000
    return ends[0] - margin, ends[1] + margin


def _within(period: tuple[int, int] | None) -> Column:
    return F.lit(True) if period is None else wallclock_micros("tpep_pickup_datetime").between(*period)


def start_misdated_trips(stream: DataFrame, out: str, checkpoint: str, period: tuple[int, int] | None,
                         available_now: bool = True) -> StreamingQuery:
    """Clean trips whose pickup lies outside ``period``, unchanged."""
    w = (stream.where(clean_trip_filter() & ~_within(period)).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(out)


def with_outside_trips(demand: DataFrame, outside: DataFrame) -> DataFrame:
    """``demand`` with the hours of the clean trips left out of it, save those of impossible dates.

    Impossible are pickups before the first trip records and after today.
    """
    pickup = F.col("tpep_pickup_datetime")
    dated = outside.where((pickup >= ntz(FIRST_PICKUP)) & (pickup < F.date_add(F.current_date(), 2).cast("timestamp_ntz")))
    count = F.sum("demand_count")
    means = [F.when(F.count("*") == 1, F.max(c)).otherwise(F.sum(F.col(c) * F.col("demand_count")) / count).alias(c)
             for c in ("avg_trip_distance", "avg_fare", "avg_total_amount")]
    return (demand.select(*PANEL_COLUMNS).union(zone_hour_demand(clean_trips(dated)).select(*PANEL_COLUMNS))
            .groupBy("pickup_zone", "pickup_hour").agg(count.alias("demand_count"), *means).select(*PANEL_COLUMNS))


def closed_until(spark: SparkSession, checkpoint: str) -> int | None:
    """The watermark that a stopped query goes on with, in microseconds; None before its first run."""
    try:
        offsets = spark.read.text(os.path.join(checkpoint, "offsets"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    found = F.regexp_extract("value", r'"batchWatermarkMs":(\d+)', 1).try_cast("long")
    return (offsets.agg(F.max(found)).first()[0] or 0) * 1000


def start_late_trips(stream: DataFrame, out: str, checkpoint: str, period: tuple[int, int] | None,
                     closed: int | None, available_now: bool = True) -> StreamingQuery:
    """Clean trips within ``period`` whose hour was closed before they arrived, unchanged."""
    hour = 3_600_000_000
    pickup = wallclock_micros("tpep_pickup_datetime")
    late = F.lit(False) if closed is None else pickup - F.pmod(pickup, F.lit(hour)) + hour <= closed
    w = (stream.where(clean_trip_filter() & _within(period) & late).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(out)


def start_watermarked_demand(stream: DataFrame, out: str, checkpoint: str, lateness: str,
                             period: tuple[int, int] | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Final per-zone hourly demand, emitted once the hour closes; later rows dropped.

    Trips outside ``period`` are left out before the watermark sees them, since one far-off
    date would close every hour before it. ``start_misdated_trips`` keeps them.
    """
    clean = clean_trips(stream).where(_within(period)).withColumn("_event", event_time("tpep_pickup_datetime"))
    agg = (clean.withWatermark("_event", lateness)
           .groupBy(F.window("_event", "1 hour").alias("w"), "pickup_zone")
           .agg(F.count(F.lit(1)).alias("demand_count"),
                F.avg("trip_distance").alias("avg_trip_distance"),
                F.avg("fare_amount").alias("avg_fare"),
                F.avg("total_amount").alias("avg_total_amount")))
    epoch0 = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    rows = agg.select(
        "pickup_zone",
        F.expr(f"timestampadd(MICROSECOND, unix_micros(w.start), {epoch0})").alias("pickup_hour"),
        "demand_count", "avg_trip_distance", "avg_fare", "avg_total_amount")
    w = (rows.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(out)
