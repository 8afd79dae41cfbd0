"""The cost report on hand-built rows, one per rule, with hand-computed
results: latest price wins (also a future one), ties fan out across
currencies, duplicate prices double totals, cost uses the unrounded price,
both window bounds are strict, unpriced usage stays, rounding is half up."""

import datetime as dt
from decimal import Decimal

from ledgerloom.operators import cost
from ledgerloom.sources.schemas import LIST_PRICES, USAGE_RECORDS

AS_OF = dt.datetime(2024, 1, 26, 6)
PREVIOUS = dt.datetime(2024, 1, 19, 6)


def _price(sku, start, currency, price):
    return (sku, "AWS", currency, "UNIT", start, None, (Decimal(price), None))


def _use(ws, sku, qty, start, end):
    return ("r", "a", ws, sku, "AWS", start, end, start.date() if start else None, "UNIT",
            Decimal(qty) if qty is not None else None, "JOBS", "ORIGINAL", start,
            (None, None, None, None, None), (None,), [])


def d(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second)


PRICES = [
    _price("A", dt.datetime(2023, 1, 1), "USD", "0.10"),
    _price("A", dt.datetime(2024, 1, 1), "USD", "0.20"),
    _price("A", dt.datetime(2023, 6, 1), "EUR", "0.15"),
    _price("A", None, "USD", "9.00"),
    _price("B", dt.datetime(2024, 1, 1), "USD", "0.50"),
    _price("B", dt.datetime(2024, 1, 1), "EUR", "0.40"),
    _price("C", dt.datetime(2024, 1, 1), "USD", "1.00"),
    _price("C", dt.datetime(2024, 1, 1), "USD", "1.00"),
    _price("D", dt.datetime(2024, 1, 1), "USD", "2.00"),
    _price("D", dt.datetime(2024, 6, 1), "USD", "3.00"),
    _price("E", dt.datetime(2024, 1, 1), "USD", "0.125"),
    _price("F", dt.datetime(2024, 1, 1), "USD", "0.101"),
    _price("F", dt.datetime(2024, 1, 1), "USD", "0.104"),
]

USAGE = [
    _use("w1", "A", "10", d(20), d(20, 1)),
    _use("w1", "A", "-2", d(21), d(21, 1)),
    _use("w1", "A", None, d(21), d(21, 1)),
    _use("w1", "A", "100", d(19), d(19, 1)),              # on the lower bound: out
    _use("w1", "A", "1", d(19, 0, 0, 1), d(19, 1)),       # in this and the previous report
    _use("w1", "A", "200", d(26, 5), d(26, 6)),           # on the upper bound: out
    _use("w1", "A", "400", d(22), None),                  # no end: out
    _use("w1", "A", "800", d(18, 23), d(19, 7)),          # in neither report
    _use("w3", "A", "50", d(20), d(20, 1)),               # workspace not listed
    _use("w1", "B", "10", d(20), d(20, 1)),
    _use("w1", "C", "3", d(20), d(20, 1)),
    _use("w2", "D", "4", d(20), d(20, 1)),
    _use("w2", "E", "100", d(20), d(20, 1)),
    _use("w2", "F", "100", d(20), d(20, 1)),
    _use("w2", "Z", "1.005", d(20), d(20, 1)),            # unpriced
]

EXPECTED = [
    ("w2", "E", "100.00", "12.50", "USD", "0.13"),
    ("w2", "D", "4.00", "12.00", "USD", "3.00"),
    ("w2", "F", "100.00", "10.40", "USD", "0.10"),
    ("w2", "F", "100.00", "10.10", "USD", "0.10"),
    ("w1", "C", "6.00", "6.00", "USD", "1.00"),
    ("w1", "B", "10.00", "5.00", "USD", "0.50"),
    ("w1", "B", "10.00", "4.00", "EUR", "0.40"),
    ("w1", "A", "9.00", "1.80", "USD", "0.20"),
    ("w2", "Z", "1.01", None, None, None),
]


def _dec(v):
    return Decimal(v) if v is not None else None


def _frames(spark):
    return (spark.createDataFrame(USAGE, USAGE_RECORDS), spark.createDataFrame(PRICES, LIST_PRICES))


def test_report_rows_and_order(spark):
    usage, prices = _frames(spark)
    rows = cost.cost_report(usage, prices, ["w1", "w2"], AS_OF, 7).collect()
    got = [(r.workspace_id, r.sku_name, r.usage_quantity, r.usage_cost, r.currency_code,
            r.cost_per_dbu) for r in rows]
    want = [(w, s, _dec(q), _dec(c), cur, _dec(p)) for w, s, q, c, cur, p in EXPECTED]
    assert sorted(got[:-1], key=str) == sorted(want[:-1], key=str)
    assert got[-1] == want[-1]                       # null cost sorts last
    costs = [r[3] for r in got[:-1]]
    assert costs == sorted(costs, reverse=True)      # costliest first


def test_previous_run(spark):
    usage, prices = _frames(spark)
    rows = cost.cost_report(usage, prices, ["w1", "w2"], PREVIOUS, 7).collect()
    assert [(r.workspace_id, r.sku_name, r.usage_quantity, r.usage_cost, r.currency_code,
             r.cost_per_dbu) for r in rows] == [
        ("w1", "A", Decimal("101.00"), Decimal("20.20"), "USD", Decimal("0.20"))]


def test_backfill_equals_one_report_per_run(spark):
    usage, prices = _frames(spark)
    back = cost.cost_report_backfill(usage, prices, PREVIOUS, AS_OF, ["w1", "w2"]).collect()
    for run in (PREVIOUS, AS_OF):
        one = cost.cost_report(usage, prices, ["w1", "w2"], run, 7).collect()
        assert sorted(map(tuple, one), key=str) == sorted(
            (tuple(r)[1:] for r in back if r.run_at == run), key=str)


def test_empty_workspace_list_selects_nothing(spark):
    usage, prices = _frames(spark)
    assert cost.cost_report(usage, prices, [], AS_OF, 7).count() == 0


def test_plan_pushes_filters_and_broadcasts_prices(spark, sf01):
    from ledgerloom import runners
    plan = runners.cost_report(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(usage_start_time), IsNotNull(usage_end_time)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
