import datetime as dt
import functools
import os

from helpers import trip, trips_df
from zonecast.plans import relational, streams


def test_streams_read_a_table_in_one_file_or_many(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{small}/trip_records.parquet").repartition(3).write.parquet(f"{scratch}/trip_records.parquet")
    want = relational.trips_to_zone_hour_demand(spark, small).count()
    for folder in (small, scratch):
        assert streams.stream_zone_hour_demand(spark, folder).count() == want
        assert streams.stream_hotspots(spark, folder).count() == 20


def test_a_stream_without_trips(spark, scratch):
    trips_df(spark, []).write.parquet(f"{scratch}/trip_records.parquet")
    assert streams.stream_clean_trips(spark, scratch).collect() == []


def test_hourly_demand_does_not_depend_on_the_number_of_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "trip_stream", functools.partial(streams.trip_stream, max_files_per_trigger=1))
    table, start = f"{scratch}/trip_records.parquet", dt.datetime(2024, 1, 1)
    rows = [trip(start + dt.timedelta(hours=h), 1) for h in range(200) for _ in range(3)]
    trips_df(spark, rows).repartition(4).write.parquet(table)
    found = {r.pickup_hour: r.demand_count for r in streams.stream_watermarked_hourly_demand(spark, scratch).collect()}
    assert found == dict.fromkeys((start + dt.timedelta(hours=h) for h in range(198)), 3)
    trips_df(spark, [trip(start + dt.timedelta(hours=5), 1)]).write.mode("append").parquet(table)
    again = {r.pickup_hour: r.demand_count for r in streams.stream_watermarked_hourly_demand(spark, scratch).collect()}
    late = spark.read.parquet(streams._out(spark, "watermarked_hourly_demand", scratch) + "/late")
    assert again == found and [r.tpep_pickup_datetime for r in late.collect()] == [start + dt.timedelta(hours=5)]


def test_a_thin_start_of_the_history_counts(spark, scratch):
    start = dt.datetime(2023, 1, 1)
    thin = [trip(start + dt.timedelta(days=d), 1) for d in range(20)]
    busy = [trip(start + dt.timedelta(days=200, hours=h), 1) for h in range(100) for _ in range(30)]
    impossible = [trip(dt.datetime(year, 1, 1), 1) for year in (1999, 2098)]  # made-up wrong clocks
    trips_df(spark, thin + busy + impossible).write.parquet(f"{scratch}/trip_records.parquet")
    found = {r.pickup_hour: r.demand_count for r in streams.stream_watermarked_hourly_demand(spark, scratch).collect()}
    assert found == {**{start + dt.timedelta(days=d): 1 for d in range(20)},
                     **{start + dt.timedelta(days=200, hours=h): 30 for h in range(98)}}
