import datetime as dt

from zonecast.operators.features import history_features


def test_history_features_hold_counts_of_hundreds_of_millions(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, start + dt.timedelta(hours=k), 500_000_000 + k % 2) for k in range(200)]
    panel = spark.createDataFrame(rows, "pickup_zone int, pickup_hour timestamp_ntz, demand_count long")
    last = history_features(panel).orderBy("pickup_hour").collect()[-1]
    assert last["rolling_mean_168"] == 500_000_000.5
    assert abs(last["rolling_std_24"] - (24 * 0.25 / 23) ** 0.5) < 1e-6
