import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import hourly_panel
from zonecast.models import synthetic
from zonecast.models.simplex import gap, simplex_least_squares

D = dt.datetime


def _did_rows(spark, noise=True):
    rng = np.random.default_rng(3)
    rows = []
    start = D(2024, 1, 1)
    for zone, treated in ((1, 1), (2, 0)):
        for h in range(28 * 24):
            t = start + dt.timedelta(hours=h)
            post = int(t >= D(2024, 1, 15))
            y = 10 + 3 * treated + 2 * post + 5 * treated * post + t.hour
            if noise:
                y += int(rng.integers(-2, 3))
            rows.append((zone, t, int(y)))
    return spark.createDataFrame(rows, "pickup_zone int, pickup_hour timestamp_ntz, "
                                       "demand_count bigint")


def test_units_that_share_a_zone_and_a_start(spark):
    rng = np.random.default_rng(2)
    rows = [(zone, D(2024, 1, 1) + dt.timedelta(hours=h), int(n)) for zone in (1, 2, 3, 4)
            for h, n in enumerate(rng.integers(1, 50, 100)) if (h + zone) % 7]
    panel = spark.createDataFrame(rows, "pickup_zone int, pickup_hour timestamp_ntz, demand_count bigint")
    sets = [[2, 3, 4], [2, 3], [4], [], [2, 9]]
    starts = [D(2024, 1, 3), D(2024, 1, 1), D(2025, 1, 1)]
    units = [(len(sets) * k + j, 1, start, own) for k, start in enumerate(starts) for j, own in enumerate(sets)]
    fits = {r["unit_id"]: r for r in synthetic.fit_units(
        panel, spark.createDataFrame([*units, (99, 77, starts[0], [1])], synthetic.UNIT_SCHEMA)).collect()}
    assert set(fits) == {u[0] for u in units}
    demand = {(zone, t): n for zone, t, n in rows}
    hours = [t for zone, t, _ in rows if zone == 1]
    for unit, _, start, own in units:
        fit = fits[unit]
        x = np.array([[demand.get((zone, t), 0) for zone in own] for t in hours], float).reshape(len(hours), -1)
        y = np.array([demand[1, t] for t in hours], float)
        pre = np.array([t < start for t in hours])
        assert (fit["pre_hours"], fit["post_hours"]) == (pre.sum(), (~pre).sum())
        if not own or not pre.any():
            assert fit["weights"] is None and fit["avg_effect"] is None
            continue
        best, least, _ = simplex_least_squares(x[pre].T @ x[pre], x[pre].T @ y[pre], float(y[pre] @ y[pre]))
        assert fit["loss"] == pytest.approx(least) and fit["weights"] == pytest.approx(best, abs=1e-6)
        if (~pre).any():
            effect = y[~pre] - x[~pre] @ best
            assert (fit["avg_effect"], fit["post_rmse"]) == pytest.approx((effect.mean(), math.sqrt((effect ** 2).mean())))


def test_simplex_weights_satisfy_kkt():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(50, 6))
    y = X @ np.array([0.5, 0.5, 0, 0, 0, 0]) + rng.normal(scale=0.1, size=50)
    w, f, ok = simplex_least_squares(X.T @ X, X.T @ y, float(y @ y))
    assert ok and abs(w.sum() - 1) < 1e-12 and np.all(w >= 0)
    assert gap(X.T @ X, X.T @ y, w) < 1e-6


def test_synthetic_control_recovers_weights_and_effect(spark):
    rng = np.random.default_rng(11)
    hours = 240
    a, b, c = (4 * rng.integers(1, 20, size=hours) for _ in range(3))
    start = D(2024, 1, 1)
    rows = []
    for h in range(hours):
        t = start + dt.timedelta(hours=h)
        treated = 0.25 * a[h] + 0.75 * b[h] + (4 if h >= 120 else 0)
        for zone, v in ((10, a[h]), (11, b[h]), (12, c[h]), (1, treated)):
            rows.append((zone, t, int(v)))
    panel = spark.createDataFrame(rows, "pickup_zone int, pickup_hour timestamp_ntz, "
                                        "demand_count bigint")
    units = spark.createDataFrame([(1, 1, start + dt.timedelta(hours=120), [10, 11, 12])], synthetic.UNIT_SCHEMA)
    fit = synthetic.fit_units(panel, units)
    weights = synthetic.donor_weights(fit)
    w = {r["donor_zone"]: r["weight"] for r in weights.collect()}
    assert w[10] == pytest.approx(0.25, abs=1e-6)
    assert w[11] == pytest.approx(0.75, abs=1e-6)
    assert w[12] == pytest.approx(0.0, abs=1e-6)
    assert tuple(fit.select("pre_hours", "post_hours", "avg_effect", "post_rmse").first()) == pytest.approx((120, 120, 4.0, 4.0), abs=1e-4)
    eff = synthetic.synthetic_effects(panel, units, weights)
    assert eff.agg(F.min("effect"), F.max("effect")).first() == pytest.approx((4.0, 4.0), abs=1e-5)


def test_donor_without_trips_counts_zero(spark):
    rows = [(1, D(2024, 1, 1, h), 2) for h in range(4)] + [(7, D(2024, 1, 1, 1), 5)]
    panel = spark.createDataFrame(rows, "pickup_zone int, pickup_hour timestamp_ntz, "
                                        "demand_count bigint")
    aligned = synthetic.aligned_donors(panel, 1, [7, 9], "2024-01-01 02:00:00")
    got = {(r["pickup_hour"].hour, r["donor_zone"]): (r["donor_demand"], r["period"])
           for r in aligned.collect()}
    assert got[(1, 7)] == (5, "pre") and got[(0, 7)] == (0, "pre")
    assert got[(3, 9)] == (0, "post") and len(got) == 8
