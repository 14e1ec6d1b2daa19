"""Forecasts, drift and tuning with small models, against figures worked out from the tables."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from zonecast.operators.features import model_table
from zonecast.plans import common, upkeep

D = dt.datetime


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_next_hour_has_the_history_of_the_next_panel_row(spark, folder):
    hour = D(2024, 1, 26, 17)
    rows = {r["pickup_zone"]: r for r in upkeep.next_hour_forecast(spark, folder, str(hour), maxIter=2).collect()}
    past = common.panel(spark, folder).where(F.col("pickup_hour") < F.lit(hour)).toPandas().sort_values("pickup_hour")
    series = {zone: part["demand_count"].to_numpy(float) for zone, part in past.groupby("pickup_zone") if len(part) >= 168}
    assert set(rows) == set(series)
    for zone, n in series.items():
        want = (n[-1], n[-24], n[-168], n[-24:].mean(), n[-168:].mean(), n[-24:].std(ddof=1))
        assert tuple(rows[zone][c] for c in upkeep.HISTORY) == pytest.approx(want)
        assert rows[zone]["forecast_hour"] == hour and rows[zone]["forecast"] is not None


def test_drift_of_the_saved_models(spark, folder):
    small = {"random_forest": {"numTrees": 3, "maxDepth": 4}, "boosted_sampled": {"maxIter": 2}, "boosted_compact": {"rounds": 2}}
    rows = upkeep.saved_model_drift(spark, folder, **small).collect()
    assert len({(r["score_date"], r["model"]) for r in rows}) == len(rows) == 21
    for day in {r["score_date"] for r in rows}:
        assert len({r["n_rows"] for r in rows if r["score_date"] == day}) == 1
    for r in rows:
        assert abs(r["bias"]) <= r["mae"] + 1e-9 and r["mae"] <= r["rmse"] + 1e-9
        assert r["rmse_ratio"] == pytest.approx(r["rmse"] / r["test_rmse"])
