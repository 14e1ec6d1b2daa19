"""Properties of the panel and its features over generated trips."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import hourly_panel, trip, trips_df
from zonecast.operators import cleaning, features, panel as panel_ops, splits
from zonecast.schemas import MODEL_TABLE_COLUMNS

START = dt.datetime(2024, 1, 1)

amount = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 50, allow_nan=False))
trip_rows = st.lists(
    st.tuples(st.integers(0, 24 * 40), st.integers(0, 3), st.one_of(st.none(), st.integers(1, 4)),
              amount, amount, amount),
    min_size=1, max_size=60)


def _build(rows):
    out = []
    for minute, second, zone, d, f, t in rows:
        pickup = START + dt.timedelta(minutes=minute * 7, seconds=second)
        out.append(trip(pickup if minute % 17 else None, zone, d, f, t))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trip_rows)
def test_panel_counts_sum_to_clean_rows(spark, rows):
    raw = trips_df(spark, _build(rows))
    clean = cleaning.clean_trips(raw)
    panel = panel_ops.zone_hour_demand(clean)
    total = panel.agg(F.sum("demand_count")).first()[0] or 0
    assert total == clean.count()
    assert clean.count() + cleaning.quarantined_trips(raw).count() == raw.count()


def test_later_counts_never_change_earlier_history(spark):
    base = {1: [(h, (h * 7) % 5 + 1) for h in range(400)]}
    changed = {1: [(h, n if h < 300 else n + 100) for h, n in base[1]]}
    a = features.model_table(hourly_panel(spark, base)).where("pickup_hour < '2024-01-13 12:00:00'")
    b = features.model_table(hourly_panel(spark, changed)).where("pickup_hour < '2024-01-13 12:00:00'")
    assert sorted(a.collect()) == sorted(b.collect())


def test_splits_are_disjoint_and_complete(spark):
    panel = hourly_panel(spark, {1: [(h, 1) for h in range(0, 900, 3)], 2: [(h, 2) for h in range(50)]})
    table = features.model_table(panel)
    train, test = splits.time_split(table)
    assert train.count() + test.count() == table.count()
    assert train.join(test, ["pickup_zone", "pickup_hour"]).count() == 0


def test_results_ignore_time_zone_and_partitioning(spark):
    rows = [trip(START + dt.timedelta(minutes=37 * i), i % 3, 1.0, 5.0, 6.0) for i in range(3000)]
    raw = trips_df(spark, rows)
    old = spark.conf.get("spark.sql.session.timeZone")

    def result(df):
        return sorted(features.model_table(
            panel_ops.zone_hour_demand(cleaning.clean_trips(df))).select(*MODEL_TABLE_COLUMNS).collect())

    try:
        first = result(raw.repartition(1))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        second = result(raw.repartition(7))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert first == second and len(first) > 0
