"""Each relational job against the DuckDB statement that states its result."""

import math
import os

import duckdb
import pytest

from zonecast.plans import relational, streams
from zonecast.plans import relational_sql as sql

CASES = {
    "trips_to_zone_hour_demand": (relational.trips_to_zone_hour_demand, sql.TRIPS_TO_ZONE_HOUR_DEMAND_SQL),
    "build_model_data": (relational.build_model_data, sql.BUILD_MODEL_DATA_SQL),
    "ingest_clean_trips": (relational.ingest_clean_trips, sql.INGEST_CLEAN_TRIPS_SQL),
    "cleaning_rejects_summary": (relational.cleaning_rejects_summary, sql.CLEANING_REJECTS_SUMMARY_SQL),
    "table_shape": (relational.table_shape, sql.TABLE_SHAPE_SQL),
    "unknown_zone_trips": (relational.unknown_zone_trips, sql.UNKNOWN_ZONE_TRIPS_SQL),
    "demand_over_time": (relational.demand_over_time, sql.DEMAND_OVER_TIME_SQL),
    "hour_of_day_profile": (relational.hour_of_day_profile, sql.HOUR_OF_DAY_PROFILE_SQL),
    "zone_totals": (relational.zone_totals, sql.ZONE_TOTALS_SQL),
    "top_zones": (relational.top_zones, sql.TOP_ZONES_SQL),
    "hotspots": (relational.hotspots, sql.HOTSPOTS_SQL),
    "ordered_head": (relational.ordered_head, sql.ORDERED_HEAD_SQL),
    "zone_series": (relational.zone_series, sql.ZONE_SERIES_SQL),
    "top_zone_cohort": (relational.top_zone_cohort, sql.TOP_ZONE_COHORT_SQL),
    "fill_hourly_gaps": (relational.fill_hourly_gaps, sql.FILL_HOURLY_GAPS_SQL),
    "clock_hour_lag_features": (relational.clock_hour_lag_features, sql.CLOCK_HOUR_LAG_FEATURES_SQL),
    "fraction_split": (relational.fraction_split, sql.FRACTION_SPLIT_SQL),
    "model_data_two_stage": (relational.model_data_two_stage, sql.MODEL_DATA_TWO_STAGE_SQL),
    "zone_profile_compact": (relational.zone_profile_compact, sql.ZONE_PROFILE_COMPACT_SQL),
    "time_split_summary": (relational.time_split_summary, sql.TIME_SPLIT_SUMMARY_SQL),
    "training_frame": (relational.training_frame, sql.TRAINING_FRAME_SQL),
    "naive_forecast_metrics": (relational.naive_forecast_metrics, sql.NAIVE_FORECAST_METRICS_SQL),
    "naive_metrics_by_zone": (relational.naive_metrics_by_zone, sql.NAIVE_METRICS_BY_ZONE_SQL),
    "did_design": (relational.did_design, sql.DID_DESIGN_SQL),
    "column_profile": (relational.column_profile, sql.COLUMN_PROFILE_SQL),
    "borough_hour_demand": (relational.borough_hour_demand, sql.BOROUGH_HOUR_DEMAND_SQL),
    "named_top_zones": (relational.named_top_zones, sql.NAMED_TOP_ZONES_SQL),
    "zone_hour_balance": (relational.zone_hour_balance, sql.ZONE_HOUR_BALANCE_SQL),
    "event_day_scan": (relational.event_day_scan, sql.EVENT_DAY_SCAN_SQL),
    "describe_trips": (relational.describe_trips, sql.DESCRIBE_TRIPS_SQL),
    "stream_zone_hour_demand": (streams.stream_zone_hour_demand, sql.TRIPS_TO_ZONE_HOUR_DEMAND_SQL),
    "stream_model_features": (streams.stream_model_features, sql.BUILD_MODEL_DATA_SQL),
    "stream_hotspots": (streams.stream_hotspots, sql.HOTSPOTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(os.path.abspath(root)), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in ("trip_records", "taxi_zones", "zone_studies"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, name):
    job, statement = CASES[name]
    for folder, con in duck.items():
        df = job(spark, folder)
        res = con.execute(statement)
        assert df.columns == [d[0] for d in res.description]
        assert _sorted(df.collect()) == _sorted(res.fetchall()), folder
