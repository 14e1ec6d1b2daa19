import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from helpers import hourly_panel, trip, trips_df
from zonecast.functions.time import hour_floor
from zonecast.operators import cleaning, features, panel as panel_ops, splits
from zonecast.plans import relational
from zonecast.sources.trips import SchemaMismatch, apply_schema
from zonecast.schemas import TRIP_SCHEMA, USED_TRIP_COLUMNS

D = dt.datetime


def test_cleaning_and_aggregation_case(spark):
    rows = [
        trip(D(2024, 1, 1, 0, 5), 132, 2, 10, 12),
        trip(D(2024, 1, 1, 0, 59, 59), 132, 4, 20, 26),
        trip(D(2024, 1, 1, 1, 0), 132, 0, 0, 0),
        trip(None, 132, 1, 5, 6),
        trip(D(2024, 1, 1, 0, 10), None, 1, 5, 6),
        trip(D(2024, 1, 1, 0, 10), 132, -1, 5, 6),
        trip(D(2024, 1, 1, 0, 10), 132, 1, -5, 6),
        trip(D(2024, 1, 1, 0, 10), 132, 1, 5, -6),
        trip(D(2024, 1, 1, 0, 10), 132, float("nan"), 5, 6),
        trip(D(2024, 1, 1, 0, 10), 132, 1, None, 6),
    ]
    raw = trips_df(spark, rows)
    panel = panel_ops.zone_hour_demand(cleaning.clean_trips(raw))
    got = sorted(tuple(r) for r in panel.collect())
    assert got == [(132, D(2024, 1, 1, 0), 2, 3.0, 15.0, 19.0),
                   (132, D(2024, 1, 1, 1), 1, 0.0, 0.0, 0.0)]
    # every dropped row goes to the quarantine, kept rows plus dropped rows = input
    assert cleaning.quarantined_trips(raw).count() == 7
    summary = {r["outcome"]: r["n_rows"] for r in cleaning.cleaning_rejects_summary(raw).collect()}
    assert summary == {"input": 10, "kept": 3, "null_pickup_time": 1, "null_pickup_zone": 1,
                       "bad_trip_distance": 2, "bad_fare_amount": 2, "bad_total_amount": 1}


def test_repeated_rows_count_each_time(spark):
    row = trip(D(2024, 1, 2, 5, 1), 7, 1.5, 8.0, 9.0)
    panel = panel_ops.zone_hour_demand(cleaning.clean_trips(trips_df(spark, [row, row, row])))
    assert panel.first()["demand_count"] == 3


def test_calendar_case(spark):
    df = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 6),), (D(2023, 1, 1),)],
                               "pickup_hour timestamp_ntz")
    got = [(r["day_of_week"], r["weekofyear"], r["is_weekend"])
           for r in features.calendar_features(df).orderBy("pickup_hour").collect()]
    assert got == [(6, 52, 1), (0, 1, 0), (5, 1, 1)]


def test_hour_floor_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(D(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
        assert df.select(hour_floor("t")).first()[0] == D(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ramp_history_features(spark):
    panel = hourly_panel(spark, {1: [(h, h + 1) for h in range(200)]})
    full = features.history_features(features.calendar_features(panel)).orderBy("pickup_hour")
    r = full.collect()[168]
    assert (r["lag_1"], r["lag_2"], r["lag_24"], r["lag_168"]) == (168.0, 167.0, 145.0, 1.0)
    assert r["rolling_mean_24"] == pytest.approx(156.5)
    assert r["rolling_mean_168"] == pytest.approx(84.5)
    assert r["rolling_std_24"] == pytest.approx(math.sqrt(50))
    assert features.model_table(panel).count() == 32
    assert features.model_table_two_stage(panel).count() == 8


def test_gaps_are_rows_not_hours(spark):
    panel = hourly_panel(spark, {5: [(0, 3), (1, 4), (5, 9)]})
    hist = features.history_features(panel).orderBy("pickup_hour").collect()
    assert hist[2]["lag_1"] == 4.0
    filled = panel_ops.fill_hourly_gaps(panel).orderBy("pickup_hour").collect()
    assert [r["demand_count"] for r in filled] == [3, 4, 0, 0, 0, 9]


def test_filling_gaps_reads_the_trips_once(spark, data_root, capsys):
    relational.fill_hourly_gaps(spark, os.path.join(data_root, "sf0.001")).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_splits_case(spark):
    panel = hourly_panel(spark, {1: [(h, 1) for h in range(9)]})
    s = splits.fraction_split(panel.select("pickup_zone", "pickup_hour", "demand_count"))
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 7, "test": 2}
    at_cutoff = spark.createDataFrame([(D(2024, 1, 25),)], "pickup_hour timestamp_ntz")
    assert splits.split_label(at_cutoff).first()["split"] == "test"


def test_schema_check_fails_before_any_job(spark):
    raw = spark.createDataFrame([(1, "x")], "VendorID int, trip_distance string")
    with pytest.raises(SchemaMismatch) as err:
        apply_schema(raw, TRIP_SCHEMA, USED_TRIP_COLUMNS)
    assert "tpep_pickup_datetime: missing" in str(err.value)
    assert "trip_distance: string cannot be cast" in str(err.value)


def test_stored_types_are_widened_and_never_narrowed(spark):
    rows = [(D(2024, 1, 1, 3), 5, 1, 2, 3)]
    raw = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, PULocationID bigint, "
                                "trip_distance int, fare_amount int, total_amount int")
    out = apply_schema(raw, TRIP_SCHEMA, USED_TRIP_COLUMNS)
    wider = {f.name: f.dataType.simpleString() for f in TRIP_SCHEMA.fields} | {"PULocationID": "bigint"}
    assert dict(out.dtypes) == wider
    assert out.first()["trip_distance"] == 1.0
    assert cleaning.clean_trips(out).schema["PULocationID"] == TRIP_SCHEMA["PULocationID"]
