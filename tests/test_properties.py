"""Properties on generated usage: the cost report does not depend on row
order or partitioning, and the backfill equals one report per run time."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.operators import cost
from ledgerloom.sources.schemas import LIST_PRICES, USAGE_RECORDS

BASE = dt.datetime(2024, 1, 1)
FIRST, LAST = dt.datetime(2024, 1, 5, 6), dt.datetime(2024, 2, 2, 6)

PRICES = [("A", "AWS", "USD", "DBU", BASE, None, (Decimal("0.125"), None)),
          ("A", "AWS", "EUR", "DBU", BASE, None, (Decimal("0.1"), None)),
          ("B", "AWS", "USD", "DBU", None, None, (Decimal("1.005"), None))]

rows = st.lists(st.tuples(
    st.sampled_from(["w1", "w2", None]),
    st.sampled_from(["A", "B", "Z"]),
    st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=3, allow_nan=False)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=40 * 24 * 60)),
    st.integers(min_value=-120, max_value=30 * 60),
), min_size=1, max_size=40)


def _usage(spark, generated):
    out = []
    for i, (ws, sku, qty, start_min, span_min) in enumerate(generated):
        start = BASE + dt.timedelta(minutes=start_min) if start_min is not None else None
        end = start + dt.timedelta(minutes=span_min) if start is not None else None
        out.append((f"r{i}", "a", ws, sku, "AWS", start, end, start.date() if start else None,
                    "DBU", qty, "JOBS", "ORIGINAL", BASE, (None, None, None, None, None),
                    (None,), []))
    return spark.createDataFrame(out, USAGE_RECORDS)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_report_ignores_order_and_partitioning(spark, generated):
    usage = _usage(spark, generated)
    prices = spark.createDataFrame(PRICES, LIST_PRICES)
    as_of = dt.datetime(2024, 1, 26, 6)
    once = _bag(cost.cost_report(usage, prices, None, as_of))
    shuffled = usage.repartition(5).orderBy("usage_quantity")
    assert _bag(cost.cost_report(shuffled, prices.repartition(3), None, as_of)) == once


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_backfill_is_the_union_of_weekly_reports(spark, generated):
    usage = _usage(spark, generated)
    prices = spark.createDataFrame(PRICES, LIST_PRICES)
    back = _bag(cost.cost_report_backfill(usage, prices, FIRST, LAST))
    union = []
    run = FIRST
    while run <= LAST:
        union += [(run, *tuple(r)) for r in cost.cost_report(usage, prices, None, run).collect()]
        run += dt.timedelta(weeks=1)
    assert back == sorted(union, key=repr)


intervals = st.lists(st.tuples(
    st.sampled_from(["c1", "c2"]), st.sampled_from(["S", "T"]),
    st.integers(min_value=0, max_value=3 * 24 * 60),          # start minute
    st.sampled_from([0, 1, 30, 59, 60, 61, 600, 1440, 2000]),  # length in minutes
), min_size=1, max_size=30)


def _interval_usage(spark, generated):
    rows = []
    for i, (cluster, sku, start_min, length) in enumerate(generated):
        start = BASE + dt.timedelta(minutes=start_min)
        end = start + dt.timedelta(minutes=length)
        rows.append((f"r{i:03d}", "a", "w", sku, "AWS", start, end, start.date(), "DBU",
                     Decimal(1), "JOBS", "ORIGINAL", BASE, (cluster, None, None, None, None),
                     (None,), []))
    return spark.createDataFrame(rows, USAGE_RECORDS)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(intervals)
def test_overlaps_match_all_pairs(spark, generated):
    from ledgerloom.operators.intervals import overlapping_usage_records
    got = sorted(tuple(r) for r in overlapping_usage_records(_interval_usage(spark, generated)).collect())
    recs = [(f"r{i:03d}", c, s, BASE + dt.timedelta(minutes=m),
             BASE + dt.timedelta(minutes=m + n)) for i, (c, s, m, n) in enumerate(generated) if n > 0]
    want = []
    for a in recs:
        for b in recs:
            if a[0] < b[0] and a[1] == b[1] and a[2] == b[2] and a[3] < b[4] and b[3] < a[4]:
                seconds = int((min(a[4], b[4]) - max(a[3], b[3])).total_seconds())
                want.append((a[1], a[2], a[0], b[0], seconds))
    assert got == sorted(want)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(intervals)
def test_uptime_sessions_match_a_single_merge(spark, generated):
    from ledgerloom.operators.intervals import cluster_uptime_sessions
    got = sorted((r.cluster_id, r.session_start, r.session_end, r.records)
                 for r in cluster_uptime_sessions(_interval_usage(spark, generated)).collect())
    want = []
    for cluster in sorted({g[0] for g in generated}):
        spans = sorted((BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=m + n))
                       for c, _, m, n in generated if c == cluster and n > 0)
        current = None
        for start, end in spans:
            if current and start <= current[1]:
                current = [current[0], max(current[1], end), current[2] + 1]
            else:
                if current:
                    want.append((cluster, *current))
                current = [start, end, 1]
        if current:
            want.append((cluster, *current))
    assert got == sorted((c, s, e, n) for c, s, e, n in want)
