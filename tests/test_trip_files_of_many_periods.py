"""Trip files whose types, spellings and columns differ, through every way of reading them."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import trip, trips_df
from zonecast.config import work_dir
from zonecast.operators.cleaning import quarantined_trips
from zonecast.plans import relational, streams
from zonecast.sources.panel_store import PanelStore
from zonecast.sources.trips import SchemaMismatch, combined_trips, read_trips

START = dt.datetime(2024, 1, 1)


def month(k):
    rows = [trip(START + dt.timedelta(days=31 * k, hours=h), zone) for h in range(30) for zone in (1, 1, 2)]
    return rows + [trip(None, 5), trip(START, None), trip(START + dt.timedelta(days=31 * k), 3, fare=-k - 1)]


@pytest.fixture()
def folder(spark, scratch):
    table = f"{scratch}/trip_records.parquet"
    fee = lambda df: df.withColumn("Airport_fee", F.lit(1.25))
    first = fee(trips_df(spark, month(0)))
    second = fee(trips_df(spark, month(1))).withColumn("PULocationID", F.col("PULocationID").cast("long"))
    second = second.withColumnRenamed("Airport_fee", "airport_fee").withColumn("VendorID", F.lit(1 << 40))
    third = trips_df(spark, month(2)).withColumn("trip_distance", F.col("trip_distance").cast("float"))
    for df in (first, second, third.withColumn("stand_fee", F.lit(2.5))):
        df.coalesce(1).write.mode("append").parquet(table)
    return scratch


def test_all_rows_and_values_are_kept(spark, folder):
    path = f"{folder}/trip_records.parquet"
    trips = combined_trips(spark, path)
    assert len(trips.columns) == 20 and dict(trips.dtypes)["PULocationID"] == "bigint"
    got = trips.agg(F.count("*"), F.count("Airport_fee"), F.count("stand_fee"), F.max("VendorID")).first()
    assert tuple(got) == (3 * 93, 2 * 93, 93, 1 << 40)
    assert relational.table_shape(spark, folder).where("dataset = 'trips'").first()["n_columns"] == 20


def test_clean_and_dropped_rows_make_up_the_input(spark, folder):
    clean = relational.ingest_clean_trips(spark, folder)
    assert clean.schema["PULocationID"].dataType.simpleString() == "int" and clean.count() == 270
    streamed = streams.stream_clean_trips(spark, folder)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, clean.collect()))
    want = quarantined_trips(read_trips(spark, f"{folder}/trip_records.parquet"))
    dropped = combined_trips(spark, streams._out(spark, "clean_trips", folder) + "/quarantine")
    assert dropped.columns == want.columns and "stand_fee" in want.columns
    assert Counter(map(tuple, dropped.collect())) == Counter(map(tuple, want.collect())) and want.count() == 9


def test_merged_and_streamed_panels_equal_the_batch_panel(spark, folder, scratch):
    want = sorted(map(tuple, relational.trips_to_zone_hour_demand(spark, folder).collect()))
    store = PanelStore(spark, f"{scratch}/store")
    store.merge(spark.read.schema("any int").parquet(f"{folder}/trip_records.parquet").inputFiles())
    assert sorted(map(tuple, store.panel().collect())) == want
    assert sorted(map(tuple, streams.stream_zone_hour_demand(spark, folder).collect())) == want
    assert streams.stream_hotspots(spark, folder).count() == 2
    assert streams.stream_model_features(spark, folder).count() == 0
    assert streams.stream_watermarked_hourly_demand(spark, folder).count() > 0


def test_a_zone_that_is_text_stops_the_job(spark, scratch):
    trips_df(spark, month(0)).write.parquet(f"{scratch}/a")
    trips_df(spark, month(1)).withColumn("PULocationID", F.lit("x")).write.parquet(f"{scratch}/b")
    with pytest.raises(SchemaMismatch, match="PULocationID"):
        read_trips(spark, [f"{scratch}/a", f"{scratch}/b"])
