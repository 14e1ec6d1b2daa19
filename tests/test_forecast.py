import datetime as dt

import numpy as np
import pandas as pd
import pytest

from helpers import hourly_panel
from zonecast.plans.reports import top_zone_forecast


def _psi(phi, theta, k=4):
    psi = [1.0]
    for j in range(1, k + 1):
        v = theta[j - 1] if j <= len(theta) else 0.0
        v += sum(phi[i] * psi[j - 1 - i] for i in range(min(len(phi), j)))
        psi.append(v)
    return np.array(psi[1:])


def test_top_zone_forecast_covers_the_test_hours(spark):
    panel = hourly_panel(spark, {1: [(h, 5) for h in range(40)], 2: [(h, 9 + h % 24) for h in range(100)]})
    rows = top_zone_forecast(panel).orderBy("pickup_hour").collect()
    assert [r["pickup_zone"] for r in rows] == [2] * 20
    assert [r["demand_count"] for r in rows] == [9 + h % 24 for h in range(80, 100)]
    assert all(np.isfinite(r["forecast"]) for r in rows)
    assert top_zone_forecast(panel.limit(0)).count() == 0
