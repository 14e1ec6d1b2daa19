"""An incrementally merged zone-hour panel table kept as additive sums.

The table stores, per (pickup_zone, pickup_hour), the trip count and the
sums of distance, fare and total, partitioned by pickup date, so merging new
trips is exact: counts and sums add, and means are derived on read. Merging
rewrites only the date partitions the new trips touch (dynamic partition
overwrite), so other zone-hours stay as they are and rows are never deleted.

A ledger beside the table records which trip files were merged. A merge is
staged in its own folder first; the ledger then records the staged merge,
the staged partitions replace the table's, and the ledger marks the merge
committed. A rerun after a stop finishes a staged merge or, when nothing
was staged, starts over; a file already committed is never merged twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.cleaning import clean_trips
from zonecast.operators.panel import sums_to_panel, zone_hour_sums
from zonecast.sources.tables import table_exists
from zonecast.sources.trips import read_trips

LEDGER_SCHEMA = "merge_id string, file string, status string, staging string"


class PanelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = os.path.join(path, "panel")
        self.ledger = os.path.join(path, "ledger")
        self.staging = os.path.join(path, "staging")

    def _read_ledger(self) -> list:
        if not table_exists(self.spark, self.ledger):
            return []
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger).collect()

    def _log(self, merge_id: str, files: Iterable[str], status: str, staging: str) -> None:
        rows = [(merge_id, f, status, staging) for f in files]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self.ledger)

    def merged_files(self) -> set[str]:
        return {r["file"] for r in self._read_ledger() if r["status"] == "committed"}

    def _publish(self, staging: str) -> None:
        staged = self.spark.read.parquet(staging)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pickup_date").parquet(self.table))

    def recover(self) -> None:
        """Finish merges that were staged but not committed."""
        entries = self._read_ledger()
        committed = {r["merge_id"] for r in entries if r["status"] == "committed"}
        pending = {}
        for r in entries:
            if r["status"] == "staged" and r["merge_id"] not in committed:
                pending.setdefault(r["merge_id"], (r["staging"], []))[1].append(r["file"])
        for merge_id, (staging, files) in pending.items():
            self._publish(staging)
            self._log(merge_id, files, "committed", staging)

    def merge(self, files: Iterable[str]) -> list[str]:
        """Merge trip files not merged before; returns the files merged now."""
        self.recover()
        done = self.merged_files()
        new = sorted({f for f in files if f not in done})
        if not new:
            return []
        sums = (zone_hour_sums(clean_trips(read_trips(self.spark, new)))
                .withColumn("pickup_date", F.to_date("pickup_hour")))
        sums = sums.persist()
        dates = [r[0] for r in sums.select("pickup_date").distinct().collect()]
        merged = sums
        if table_exists(self.spark, self.table) and dates:
            old = self.spark.read.parquet(self.table).where(F.col("pickup_date").isin(*dates))
            merged = (old.unionByName(sums)
                      .groupBy("pickup_zone", "pickup_hour", "pickup_date")
                      .agg(F.sum("demand_count").alias("demand_count"),
                           F.sum("sum_trip_distance").alias("sum_trip_distance"),
                           F.sum("sum_fare").alias("sum_fare"),
                           F.sum("sum_total_amount").alias("sum_total_amount")))
        merge_id = uuid.uuid4().hex
        staging = os.path.join(self.staging, merge_id)
        merged.write.mode("overwrite").parquet(staging)
        self._log(merge_id, new, "staged", staging)
        self._publish(staging)
        self._log(merge_id, new, "committed", staging)
        sums.unpersist()
        return new

    def panel(self) -> DataFrame:
        """The panel: one row per zone-hour with the count and three means."""
        return sums_to_panel(self.spark.read.parquet(self.table))
