"""Physical plan checks: pruned scans, pushed filters, no Python in the feature path."""

import contextlib
import io
import os
import re

from zonecast.plans import common


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_panel_scan_is_pruned_and_filtered(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(common.panel(spark, os.path.join(data_root, "sf0.001")))
    scan = re.search(r"\(\d+\) Scan parquet.*?\n\n", plan, re.S).group(0)
    read_schema = scan.split("ReadSchema: ")[1]
    for c in ("tpep_pickup_datetime", "PULocationID", "trip_distance", "fare_amount", "total_amount"):
        assert c in read_schema
    for c in ("tip_amount", "VendorID", "DOLocationID", "passenger_count"):
        assert c not in read_schema
    assert "IsNotNull(PULocationID)" in scan
    assert "GreaterThanOrEqual(trip_distance,0.0)" in scan


def test_feature_path_stays_in_the_jvm(spark, data_root):
    plan = _plan(common.model_data(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" in plan
    assert "HashAggregate" in plan
