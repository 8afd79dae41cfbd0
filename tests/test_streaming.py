"""Streaming jobs on small feeds built by the tests, delivered as arrival
files in order; results compared with hand-computed answers."""

import datetime as dt
import glob
import os
import random
import tempfile
import time
from decimal import Decimal

import pytest

from ledgerloom.sources.schemas import COPY_EVENTS, LIST_PRICES, USAGE_RECORDS, WORKSPACES
from ledgerloom.streaming import usage_streams as us

T0 = dt.datetime(2024, 3, 1, 0, 0)


def _usage(record_id, ws, sku, start, end, qty, ingested, cluster=None, product="JOBS"):
    return (record_id, "acct", ws, sku, "AWS", start, end, start.date() if start else None, "DBU",
            Decimal(qty) if qty is not None else None, product, "ORIGINAL", ingested,
            (cluster, None, None, None, None), ("user",), [])


def _land(spark, batches, schema):
    """Write each batch as one arrival file, oldest first."""
    root = tempfile.mkdtemp(prefix="ledgerloom-feed-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    base = time.time() - 1000
    for i, rows in enumerate(batches):
        scratch = os.path.join(root, f"batch-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(scratch)
        for part in glob.glob(os.path.join(scratch, "part-*.parquet")):
            target = os.path.join(landing, f"arrival-{i:04d}.parquet")
            os.rename(part, target)
            os.utime(target, (base + 10 * i, base + 10 * i))
    return root, landing


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dedup_keeps_one_copy_per_record(spark):
    a = _usage("a", "w1", "S", T0, T0 + dt.timedelta(hours=1), "1", T0 + dt.timedelta(hours=2))
    b = _usage("b", None, "S", None, None, None, T0 + dt.timedelta(hours=3))
    root, landing = _land(spark, [[a, a, b], [b]], USAGE_RECORDS)
    _run(us.start_dedup_usage(us.read_usage_stream(spark, landing), f"{root}/out", f"{root}/ckpt"))
    got = spark.read.parquet(f"{root}/out").collect()
    assert sorted(r.record_id for r in got) == ["a", "b"]


def test_records_that_come_too_late_are_counted(spark):
    rows = [_usage(name, "w1", "S", T0, T0, "1", T0 + dt.timedelta(hours=hours)) for name, hours in (("a", 9), ("b", 10), ("late", 1))]
    root, landing = _land(spark, [[row] for row in rows], USAGE_RECORDS)
    for delay, dropped in (("1 hour", 1), ("12 hours", 0)):
        query = us.start_dedup_usage(us.read_usage_stream(spark, landing), f"{root}/{dropped}", f"{root}/ckpt{dropped}", delay=delay)
        _run(query)
        assert us.late_records(query) == dropped
        assert spark.read.parquet(f"{root}/{dropped}").count() == 3 - dropped


def test_sessions_close_after_thirty_minutes(spark):
    starts = [T0, T0 + dt.timedelta(minutes=29, seconds=59),
              T0 + dt.timedelta(minutes=59, seconds=59),          # 30 min after previous: new
              T0 + dt.timedelta(hours=3)]
    rows = [_usage(f"r{i}", "w", "S", s, s + dt.timedelta(minutes=5), "1", s + dt.timedelta(hours=1),
                   cluster="c1") for i, s in enumerate(starts)]
    rows.append(_usage("nocluster", "w", "S", T0, T0, "1", T0))
    root, landing = _land(spark, [rows[:2], rows[2:]], USAGE_RECORDS)
    _run(us.start_cluster_sessions(us.read_usage_stream(spark, landing), f"{root}/out", f"{root}/ckpt"))
    got = sorted((r.session_start, r.session_end, r.records)
                 for r in us.read_cluster_sessions(spark, f"{root}/out").collect())
    half = dt.timedelta(minutes=30)
    assert got == [(starts[0], starts[1] + half, 2), (starts[2], starts[2] + half, 1),
                   (starts[3], starts[3] + half, 1)]


def test_late_record_merges_sessions(spark):
    # Two sessions in the first batch; a record between them in the second
    # batch joins both into one, and the later session disappears.
    def rec(rid, minutes):
        s = T0 + dt.timedelta(minutes=minutes)
        return _usage(rid, "w", "S", s, s + dt.timedelta(minutes=5), "1", T0, cluster="c1")
    other = _usage("o", "w", "S", T0, T0 + dt.timedelta(minutes=5), "1", T0, cluster="c2")
    root, landing = _land(spark, [[rec("a", 0), rec("b", 40), other], [rec("c", 20)]],
                          USAGE_RECORDS)
    _run(us.start_cluster_sessions(us.read_usage_stream(spark, landing), f"{root}/out",
                                   f"{root}/ckpt"))
    got = sorted((r.cluster_id, r.session_start, r.session_end, r.records)
                 for r in us.read_cluster_sessions(spark, f"{root}/out").collect())
    half = dt.timedelta(minutes=30)
    assert got == [("c1", T0, T0 + dt.timedelta(minutes=40) + half, 3), ("c2", T0, T0 + half, 1)]


@pytest.mark.parametrize("compact_every", [0, 2])
def test_sessions_over_many_batches_equal_one_pass(spark, compact_every):
    rng = random.Random(4)
    minutes = [(f"c{rng.randrange(3)}", rng.randrange(0, 4000, 10)) for _ in range(120)]
    rows = [_usage(f"r{i}", "w", "S", T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 5), "1", T0, cluster=c)
            for i, (c, m) in enumerate(minutes)]
    root, landing = _land(spark, [rows[i::5] for i in range(5)], USAGE_RECORDS)
    _run(us.start_cluster_sessions(us.read_usage_stream(spark, landing), f"{root}/out", f"{root}/ckpt", compact_every=compact_every))
    want = []
    for cluster, m in sorted(minutes):
        if want and want[-1][0] == cluster and m < want[-1][2]:
            want[-1][2:] = [m + 30, want[-1][3] + 1]
        else:
            want.append([cluster, m, m + 30, 1])
    at = lambda time: (time - T0).total_seconds() / 60
    got = us.read_cluster_sessions(spark, f"{root}/out").collect()
    assert sorted([r.cluster_id, at(r.session_start), at(r.session_end), r.records] for r in got) == want


@pytest.mark.parametrize("compact_every", [0, 1])
def test_sliding_windows_cover_each_start_four_times(spark, compact_every):
    start = dt.datetime(2024, 3, 1, 7, 30)
    rows = [_usage("a", "w1", "S", start, start, "2", start),
            _usage("b", "w1", "S", start, start, None, start + dt.timedelta(hours=1))]
    root, landing = _land(spark, [rows[:1], rows[1:]], USAGE_RECORDS)
    _run(us.start_sliding_usage(us.read_usage_stream(spark, landing), f"{root}/out", f"{root}/ckpt",
                                compact_every=compact_every))
    got = sorted((r.window_start, r.records, r.quantity)
                 for r in us.read_sliding_usage(spark, f"{root}/out").collect())
    expect_starts = [dt.datetime(2024, 2, 29, 12), dt.datetime(2024, 2, 29, 18),
                     dt.datetime(2024, 3, 1, 0), dt.datetime(2024, 3, 1, 6)]
    assert got == [(s, 2, Decimal("2")) for s in expect_starts]


def _prices(spark):
    rows = [("S", "AWS", "USD", "DBU", dt.datetime(2024, 1, 1), None, (Decimal("0.5"), None)),
            ("S", "AWS", "EUR", "DBU", dt.datetime(2024, 1, 1), None, (Decimal("0.4"), None))]
    return spark.createDataFrame(rows, LIST_PRICES)


def test_hourly_cost_leaves_out_records_too_late(spark):
    late_start = T0 - dt.timedelta(days=41)
    batches = [
        [_usage("a", "w", "S", T0, T0, "1", T0 + dt.timedelta(hours=1))],
        # Arrives after a record that started 41 days later: too late.
        [_usage("late", "w", "S", late_start, late_start, "5", T0 + dt.timedelta(hours=2)),
         # Only 39 days before: kept, merged into its old hour.
         _usage("ok", "w", "S", T0 - dt.timedelta(days=39), T0, "3", T0 + dt.timedelta(hours=2))],
    ]
    root, landing = _land(spark, batches, USAGE_RECORDS)
    _run(us.start_hourly_cost(us.read_usage_stream(spark, landing), _prices(spark), f"{root}/out",
                              f"{root}/ckpt"))
    got = sorted((r.window_start, r.currency_code, r.quantity, r.cost)
                 for r in us.read_hourly_cost(spark, f"{root}/out").collect())
    old = T0 - dt.timedelta(days=39)
    assert got == [(old, "EUR", Decimal("3.00"), Decimal("1.20")),
                   (old, "USD", Decimal("3.00"), Decimal("1.50")),
                   (T0, "EUR", Decimal("1.00"), Decimal("0.40")),
                   (T0, "USD", Decimal("1.00"), Decimal("0.50"))]


def test_hourly_cost_late_rule_within_one_batch(spark):
    # Within one arrival file, only rows that arrived strictly earlier count.
    early = T0 + dt.timedelta(days=50)
    batch = [_usage("x", "w", "S", early, early, "1", T0 + dt.timedelta(hours=1)),
             _usage("y", "w", "S", T0, T0, "1", T0 + dt.timedelta(hours=2)),
             _usage("z", "w", "S", T0, T0, "1", T0 + dt.timedelta(hours=1))]
    root, landing = _land(spark, [batch], USAGE_RECORDS)
    _run(us.start_hourly_cost(us.read_usage_stream(spark, landing), _prices(spark), f"{root}/out",
                              f"{root}/ckpt"))
    got = {(r.window_start, r.currency_code): r.quantity
           for r in us.read_hourly_cost(spark, f"{root}/out").collect()}
    # y arrived after x (50 days later start): too late; z arrived with x: kept.
    assert got[(T0, "USD")] == Decimal("1.00")


@pytest.mark.parametrize("restart", [False, True])
def test_hourly_cost_late_rule_when_one_arrival_time_spans_batches(spark, restart):
    arrival, early = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=50)
    batches = [[_usage("x", "w", "S", early, early, "1", arrival)],
               # Arrives together with x, so x doesn't make it late.
               [_usage("y", "w", "S", T0, T0, "2", arrival)],
               # Arrives after x: too late.
               [_usage("z", "w", "S", T0, T0, "4", arrival + dt.timedelta(minutes=1))]]
    root, landing = _land(spark, batches[:1] if restart else batches, USAGE_RECORDS)

    def run():
        _run(us.start_hourly_cost(us.read_usage_stream(spark, landing), _prices(spark),
                                  f"{root}/out", f"{root}/ckpt"))

    run()
    if restart:
        _add_files(spark, landing, root, batches[1:], USAGE_RECORDS, 1)
        run()
    got = {(r.window_start, r.currency_code): r.quantity
           for r in us.read_hourly_cost(spark, f"{root}/out").collect()}
    assert got[(T0, "USD")] == Decimal("2.00") and got[(early, "USD")] == Decimal("1.00")


def test_budget_alerts_fire_once_per_threshold(spark):
    ws = [("w1", "a", "one", "AWS", "us", "RUNNING", T0, Decimal("10"), "USD"),
          ("w2", "a", "two", "AWS", "us", "RUNNING", T0, None, None)]
    workspaces = spark.createDataFrame(ws, WORKSPACES)
    t = [T0 + dt.timedelta(hours=h) for h in range(6)]
    batches = [[_usage("r1", "w1", "S", T0, T0, "12", t[1]),       # 6.00 of 10
                _usage("r2", "w1", "S", T0, T0, "4", t[2])],        # 8.00: reaches 80%
               [_usage("r3", "w1", "S", T0, T0, "-10", t[3]),       # 3.00: drop
                _usage("r4", "w1", "S", T0, T0, "12", t[4]),        # 9.00: no second 80% alert
                _usage("r5", "w1", "S", T0, T0, "2", t[5]),         # 10.00: reaches 100%
                _usage("r6", "w2", "S", T0, T0, "100", t[5])]]      # no budget
    root, landing = _land(spark, batches, USAGE_RECORDS)
    _run(us.start_budget_alerts(us.read_usage_stream(spark, landing), _prices(spark), workspaces,
                                f"{root}/out", f"{root}/ckpt"))
    got = sorted((r.threshold, r.alerted_at, r.cost_at_alert)
                 for r in us.read_budget_alerts(spark, f"{root}/out").collect())
    assert got == [(0.8, t[2], Decimal("8.00")), (1.0, t[5], Decimal("10.00"))]


@pytest.mark.parametrize("compact_every", [0, 1])
def test_copy_monitor_counts_each_event_once(spark, compact_every):
    def ev(eid, run, kind, minute, rows=None):
        return (eid, run, "copy_catalog", eid, "c", "s", kind, T0 + dt.timedelta(minutes=minute),
                rows, None)
    batches = [[ev(1, 1, "started", 5), ev(2, 1, "copied", 1, 10), ev(2, 1, "copied", 1, 10)],
               [ev(3, 1, "started", 7), ev(4, 2, "started", 3)]]
    root, landing = _land(spark, batches, COPY_EVENTS)
    _run(us.start_copy_monitor(us.read_event_stream(spark, landing), f"{root}/out", f"{root}/ckpt",
                               compact_every=compact_every))
    got = {r.run_id: r for r in us.read_copy_monitor(spark, f"{root}/out").collect()}
    assert (got[1].started, got[1].copied, got[1].rows_written, got[1].outcome) == (2, 1, 10, "stopped")
    assert got[1].started_at == T0 + dt.timedelta(minutes=1)
    assert got[2].outcome == "stopped" and got[2].rows_written == 0


def _add_files(spark, landing, root, batches, schema, start_index):
    base = time.time() - 500
    for i, rows in enumerate(batches, start=start_index):
        scratch = os.path.join(root, f"more-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(scratch)
        for part in glob.glob(os.path.join(scratch, "part-*.parquet")):
            target = os.path.join(landing, f"arrival-{i:04d}.parquet")
            os.rename(part, target)
            os.utime(target, (base + 10 * i, base + 10 * i))


def _feed_batches():
    out = []
    for b in range(4):
        rows = []
        for j in range(6):
            start = T0 + dt.timedelta(hours=3 * b + j // 2, minutes=7 * j)
            rows.append(_usage(f"b{b}r{j}", f"w{j % 2}", "S", start, start + dt.timedelta(hours=1),
                               str(j + 1), T0 + dt.timedelta(hours=10 * b + 1)))
        rows.append(rows[0])                                  # a re-delivered copy
        out.append(rows)
    return out


def test_hourly_cost_restart_neither_loses_nor_repeats(spark):
    batches = _feed_batches()
    root, landing = _land(spark, batches, USAGE_RECORDS)
    _run(us.start_hourly_cost(us.read_usage_stream(spark, landing), _prices(spark),
                              f"{root}/once", f"{root}/ckpt-once"))
    once = sorted(tuple(r) for r in us.publish_hourly_cost(spark, f"{root}/once").collect())

    root2, landing2 = _land(spark, batches[:2], USAGE_RECORDS)
    _run(us.start_hourly_cost(us.read_usage_stream(spark, landing2), _prices(spark),
                              f"{root2}/out", f"{root2}/ckpt"))
    _add_files(spark, landing2, root2, batches[2:], USAGE_RECORDS, 2)
    _run(us.start_hourly_cost(us.read_usage_stream(spark, landing2), _prices(spark),
                              f"{root2}/out", f"{root2}/ckpt"))
    resumed = sorted(tuple(r) for r in us.publish_hourly_cost(spark, f"{root2}/out").collect())
    assert resumed == once


def test_hourly_cost_compaction_keeps_results(spark):
    batches = _feed_batches()
    root, landing = _land(spark, batches, USAGE_RECORDS)
    _run(us.start_hourly_cost(us.read_usage_stream(spark, landing), _prices(spark),
                              f"{root}/plain", f"{root}/ckpt-plain", compact_every=0))
    plain = sorted(tuple(r) for r in us.read_hourly_cost(spark, f"{root}/plain").collect())
    assert not os.path.exists(f"{root}/plain/compacted")

    # Batches 0-2, then a restart with batch 3: snapshots after batches 1 and 3.
    root2, landing2 = _land(spark, batches[:3], USAGE_RECORDS)
    _run(us.start_hourly_cost(us.read_usage_stream(spark, landing2), _prices(spark),
                              f"{root2}/out", f"{root2}/ckpt", compact_every=2))
    assert os.path.exists(f"{root2}/out/compacted/through=1/_SUCCESS")
    partial = sorted(tuple(r) for r in us.read_hourly_cost(spark, f"{root2}/out").collect())
    _add_files(spark, landing2, root2, batches[3:], USAGE_RECORDS, 3)
    _run(us.start_hourly_cost(us.read_usage_stream(spark, landing2), _prices(spark),
                              f"{root2}/out", f"{root2}/ckpt", compact_every=2))
    assert os.path.exists(f"{root2}/out/compacted/through=3/_SUCCESS")
    # A snapshot whose write never committed (made up for the test: no
    # _SUCCESS marker) is ignored.
    os.makedirs(f"{root2}/out/compacted/through=9")
    with open(f"{root2}/out/compacted/through=9/part-0.parquet", "w") as f:
        f.write("not parquet")
    assert sorted(tuple(r) for r in us.read_hourly_cost(spark, f"{root2}/out").collect()) == plain
    assert set(partial) < set(plain)                       # batch 3 adds later hours


def test_budget_alerts_fire_once_across_a_restart(spark):
    # 80% (8.00) is reached before the restart, 100% (10.00) after it.
    ws = [("w0", "a", "zero", "AWS", "us", "RUNNING", T0, Decimal("10"), "USD")]
    workspaces = spark.createDataFrame(ws, WORKSPACES)
    batches = _feed_batches()
    root, landing = _land(spark, batches[:2], USAGE_RECORDS)
    out, ckpt = f"{root}/alerts", f"{root}/ckpt"
    _run(us.start_budget_alerts(us.read_usage_stream(spark, landing), _prices(spark), workspaces,
                                out, ckpt))
    _add_files(spark, landing, root, batches[2:], USAGE_RECORDS, 2)
    _run(us.start_budget_alerts(us.read_usage_stream(spark, landing), _prices(spark), workspaces,
                                out, ckpt))
    alerts = us.read_budget_alerts(spark, out).collect()
    assert sorted(a.threshold for a in alerts) == [0.8, 1.0]


def test_state_is_shared_out_over_the_given_number_of_tasks(spark):
    event = (1, 1, "copy_catalog", 1, "c", "s", "started", T0, None, None)
    root, landing = _land(spark, [[event]], COPY_EVENTS)
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    _run(us.start_copy_monitor(us.read_event_stream(spark, landing), f"{root}/out", f"{root}/ckpt", state_partitions=2))
    for step in ("0", "1"):
        assert sorted(name for name in os.listdir(f"{root}/ckpt/state/{step}") if name.isdigit()) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == setting


def test_sliding_usage_keeps_no_windows_as_state(spark):
    rows = [_usage(f"r{i}", "w1", "S", T0, T0, "2", T0 + dt.timedelta(hours=3 * i)) for i in range(3)]
    root, landing = _land(spark, [[row] for row in rows], USAGE_RECORDS)
    query = us.start_sliding_usage(us.read_usage_stream(spark, landing), f"{root}/out", f"{root}/ckpt")
    _run(query)
    assert [[state["operatorName"] for state in progress["stateOperators"]] for progress in query.recentProgress][0] == ["dedupe"]
    assert {(r.records, r.quantity) for r in us.read_sliding_usage(spark, f"{root}/out").collect()} == {(3, Decimal("6"))}


def test_a_batch_writes_only_its_own_sessions(spark):
    rows = [_usage(f"r{i}", "w", "S", T0 + dt.timedelta(minutes=20 * i), T0, "1", T0, cluster="c1") for i in range(3)]
    root, landing = _land(spark, [[row] for row in rows], USAGE_RECORDS)
    _run(us.start_cluster_sessions(us.read_usage_stream(spark, landing), f"{root}/out", f"{root}/ckpt"))
    assert [r.records for r in spark.read.parquet(f"{root}/out/partials").collect()] == [1, 1, 1]
    assert [r.records for r in us.read_cluster_sessions(spark, f"{root}/out").collect()] == [3]


def test_budget_alerts_keep_only_budgeted_usage_as_state(spark):
    workspaces = spark.createDataFrame([("w1", "a", "one", "AWS", "us", "RUNNING", T0, Decimal("10"), "USD"),
                                        ("w2", "a", "two", "AWS", "us", "RUNNING", T0, None, None)], WORKSPACES)
    rows = [_usage(f"r{i}", "w1" if i == 0 else "w2", "S", T0, T0, "20", T0) for i in range(4)]
    root, landing = _land(spark, [rows], USAGE_RECORDS)
    query = us.start_budget_alerts(us.read_usage_stream(spark, landing), _prices(spark), workspaces, f"{root}/out", f"{root}/ckpt")
    _run(query)
    assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] == 1
    assert us.read_budget_alerts(spark, f"{root}/out").count() == 2
