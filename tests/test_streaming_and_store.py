import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import trip, trips_df
from zonecast.operators import cleaning, features, panel as panel_ops
from zonecast.schemas import MODEL_TABLE_COLUMNS, PANEL_COLUMNS
from zonecast.sources.panel_store import PanelStore
from zonecast.streaming import jobs
from zonecast.streaming.sources import trip_stream

D = dt.datetime


def _rows(seed, n, late=False):
    import random
    r = random.Random(seed)
    out = []
    for _ in range(n):
        day = r.randint(1, 20) if not late else r.randint(1, 3)
        t = D(2024, 1, day, r.randint(0, 23), r.randint(0, 59))
        out.append(trip(t, r.choice([1, 2, 3]), r.choice([0.0, 1.5, 2.0, -1.0]),
                        r.choice([5.0, 7.5, float("nan")]), 9.0))
    return out


def _write_files(spark, folder, batches):
    paths = []
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"trips_{i:03d}.parquet")
        trips_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _single_files(folder):
    # the stream reads plain files: move each written part file next to the others
    for d in sorted(os.listdir(folder)):
        full = os.path.join(folder, d)
        if os.path.isdir(full):
            part = [f for f in os.listdir(full) if f.endswith(".parquet")][0]
            os.rename(os.path.join(full, part), os.path.join(folder, f"{d}.part.parquet"))


def _rows_of(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


def test_stream_panel_survives_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    batches = [_rows(1, 500), _rows(2, 500), _rows(3, 200, late=True), _rows(1, 500)]
    _write_files(spark, src, batches[:2])
    _single_files(src)
    out = os.path.join(scratch, "out")
    jobs.panel_stream(spark, src, out, "*.part.parquet", feature_table=True, hotspot_table=True)
    # new files arrive after a stop, including late pickups and a repeated report
    later = os.path.join(scratch, "later")
    _write_files(spark, later, batches[2:])
    _single_files(later)
    for f in os.listdir(later):
        if f.endswith(".part.parquet"):
            os.rename(os.path.join(later, f), os.path.join(src, "b" + f))
    sink = jobs.panel_stream(spark, src, out, "*.part.parquet", feature_table=True,
                             hotspot_table=True)
    all_rows = trips_df(spark, [r for b in batches for r in b])
    batch_panel = panel_ops.zone_hour_demand(cleaning.clean_trips(all_rows))
    assert _rows_of(spark.read.parquet(sink.panel), PANEL_COLUMNS) == _rows_of(batch_panel, PANEL_COLUMNS)
    want_model = features.model_table(batch_panel)
    assert want_model.count() > 0
    got_model = spark.read.parquet(sink.features)
    assert _rows_of(got_model, MODEL_TABLE_COLUMNS) == _rows_of(want_model, MODEL_TABLE_COLUMNS)


def test_replayed_batch_restores_rows_lost_by_a_stop(spark, scratch):
    table, staging = os.path.join(scratch, "table"), os.path.join(scratch, "staging")
    rows = lambda *r: spark.createDataFrame(r, "k int, v int, day int")
    args = (table, ["k"], "day", staging)
    jobs.merge_changed_rows(rows((1, 1, 1), (2, 1, 1), (3, 1, 2)), *args, 0)
    batch = rows((2, 5, 1), (4, 5, 2))
    jobs.merge_changed_rows(batch, *args, 1)
    want = [(1, 1, 1), (2, 5, 1), (3, 1, 2), (4, 5, 2)]
    assert _rows_of(spark.read.parquet(table), ["k", "v", "day"]) == want
    # made-up stop: day 1 was removed and its new rows had not arrived
    rows((3, 1, 2), (4, 5, 2)).write.mode("overwrite").partitionBy("day").parquet(table)
    jobs.merge_changed_rows(batch, *args, 1)
    assert _rows_of(spark.read.parquet(table), ["k", "v", "day"]) == want


def test_clean_stream_is_exactly_once(spark, scratch):
    src = os.path.join(scratch, "in")
    batches = [_rows(4, 50), _rows(5, 50)]
    _write_files(spark, src, batches)
    _single_files(src)
    out = os.path.join(scratch, "out")
    first = jobs.clean_trips_stream(spark, src, out, "*.part.parquet")
    again = jobs.clean_trips_stream(spark, src, out, "*.part.parquet")
    raw = trips_df(spark, [r for b in batches for r in b])
    assert again.count() == first.count() == cleaning.clean_trips(raw).count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() + first.count() == raw.count()


def test_panel_store_merges_exactly_and_idempotently(spark, scratch):
    batches = [_rows(6, 80), _rows(7, 80), _rows(8, 80)]
    files = _write_files(spark, os.path.join(scratch, "files"), batches)
    store = PanelStore(spark, os.path.join(scratch, "store"))
    assert store.merge(files[:1]) == files[:1]
    assert store.merge(files[:2]) == files[1:2]
    assert store.merge(files) == files[2:]
    assert store.merge(files) == []
    raw = trips_df(spark, [r for b in batches for r in b])
    want = panel_ops.zone_hour_demand(cleaning.clean_trips(raw))
    assert _rows_of(store.panel(), PANEL_COLUMNS) == _rows_of(want, PANEL_COLUMNS)


def test_panel_store_finishes_a_staged_merge(spark, scratch):
    files = _write_files(spark, os.path.join(scratch, "files"), [_rows(9, 50), _rows(10, 50)])
    store = PanelStore(spark, os.path.join(scratch, "store"))
    store.merge(files[:1])
    original_publish = store._publish
    calls = []

    def failing_publish(staging):
        calls.append(staging)
        raise RuntimeError("stopped")  # simulate a stop after staging

    store._publish = failing_publish
    try:
        store.merge(files)
    except RuntimeError:
        pass
    store._publish = original_publish
    assert store.merge(files) == []
    raw = trips_df(spark, _rows(9, 50) + _rows(10, 50))
    want = panel_ops.zone_hour_demand(cleaning.clean_trips(raw))
    assert _rows_of(store.panel(), PANEL_COLUMNS) == _rows_of(want, PANEL_COLUMNS)


def test_a_far_off_pickup_date_does_not_close_the_month(spark, scratch):
    src = os.path.join(scratch, "in")
    # made-up trips, three per hour over nine days in three files; one clock is ten months ahead
    days = [[trip(D(2024, 1, 1 + 3 * k + h // 24, h % 24, m), 1) for h in range(72) for m in (5, 25, 45)]
            for k in range(3)]
    _write_files(spark, src, [days[0] + [trip(D(2024, 11, 5), 1)], *days[1:]])
    _single_files(src)
    stream = lambda: trip_stream(spark, src, "*.part.parquet", 1)
    period = jobs.usual_period(trips_df(spark, [t for d in days for t in d] + [trip(D(2024, 11, 5), 1)]))
    path = lambda name: os.path.join(scratch, name)
    jobs._run(jobs.start_misdated_trips(stream(), path("misdated"), path("c1"), period))
    jobs._run(jobs.start_watermarked_demand(stream(), path("demand"), path("c2"), "1 hour", period))
    assert [r[0] for r in spark.read.parquet(path("misdated")).select("tpep_pickup_datetime").collect()] == [D(2024, 11, 5)]
    demand = {r.pickup_hour: r.demand_count for r in spark.read.parquet(path("demand")).collect()}
    hours = [D(2024, 1, 1) + dt.timedelta(hours=h) for h in range(9 * 24)]
    # the last hours stay open until later trips arrive
    assert demand == dict.fromkeys(hours[:-2], 3)
