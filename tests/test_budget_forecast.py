"""Budget forecast breaches and cost per identity and product on hand-built
rows with hand-computed results."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators import breakdowns
from ledgerloom.sources.schemas import LIST_PRICES, USAGE_RECORDS, WORKSPACES


def _price(sku, currency, price):
    return (sku, "AWS", currency, "UNIT", dt.datetime(2024, 1, 1), None, (Decimal(price), None))


def _use(ws, sku, qty, day, run_as=None, product="JOBS"):
    start = dt.datetime.combine(day, dt.time(12))
    return ("r", "a", ws, sku, "AWS", start, start + dt.timedelta(hours=1), day, "UNIT",
            Decimal(qty), product, "ORIGINAL", start,
            (None, None, None, None, None), (run_as,), [])


def _ws(ws, budget, currency):
    return (ws, "a", ws, "AWS", "us-east-1", "RUNNING", dt.datetime(2023, 1, 1),
            Decimal(budget) if budget is not None else None, currency)


PRICES = [_price("A", "USD", "1.00"), _price("E", "EUR", "1.00")]

WORKSPACES_ROWS = [
    _ws("w1", "100", "USD"),
    _ws("w2", "100", "USD"),
    _ws("w3", "50", "USD"),
    _ws("w4", "10", "EUR"),       # budget not in US dollars: never listed
    _ws("w5", None, None),        # no budget
    _ws("w6", "1", "USD"),        # budgeted but no usage: projects 0
]

USAGE = [
    _use("w1", "A", "50", dt.date(2024, 3, 1)),
    _use("w1", "A", "14", dt.date(2024, 3, 15)),
    _use("w2", "A", "42", dt.date(2024, 3, 20)),
    _use("w2", "A", "1000", dt.date(2024, 3, 21)),     # after the cut-off day
    _use("w2", "E", "500", dt.date(2024, 3, 20)),      # priced in euros only
    _use("w3", "A", "70", dt.date(2024, 2, 27)),
    _use("w4", "A", "999", dt.date(2024, 3, 20)),
    _use("w5", "A", "999", dt.date(2024, 3, 20)),
    _use(None, "A", "999", dt.date(2024, 3, 20)),      # no workspace
]


@pytest.fixture()
def frames(spark):
    return (spark.createDataFrame(USAGE, USAGE_RECORDS),
            spark.createDataFrame(PRICES, LIST_PRICES),
            spark.createDataFrame(WORKSPACES_ROWS, WORKSPACES))


def _breaches(frames, as_of):
    usage, prices, workspaces = frames
    rows = breakdowns.budget_forecast_breach(usage, prices, workspaces, as_of, 7).collect()
    return {r.workspace_id: r for r in rows}


def test_breach_mid_month(frames):
    # Trend days 14-20 March, 11 days left. w1: 64 + 14/7 * 11 = 86 (under 100);
    # w2: 42 + 42/7 * 11 = 108 (over 100); w3's February usage is in neither sum.
    got = _breaches(frames, dt.date(2024, 3, 20))
    assert set(got) == {"w2"}
    row = got["w2"]
    assert row.month == dt.date(2024, 3, 1)
    assert row.month_to_date_cost == Decimal("42.00")
    assert row.daily_rate == pytest.approx(6.0)
    assert row.projected_cost == pytest.approx(108.0)
    assert row.projected_used == pytest.approx(1.08)


def test_trend_reaches_into_previous_month(frames):
    # Trend days 26 February - 3 March, 28 days left. w1: 50 + 50/7 * 28 = 250;
    # w3: 0 + 70/7 * 28 = 280 with nothing spent in March yet.
    got = _breaches(frames, dt.date(2024, 3, 3))
    assert set(got) == {"w1", "w3"}
    assert got["w1"].projected_cost == pytest.approx(250.0)
    assert got["w3"].month_to_date_cost == Decimal("0.00")
    assert got["w3"].projected_cost == pytest.approx(280.0)


def test_cost_by_run_as_and_product(spark):
    usage = spark.createDataFrame([
        _use("w1", "A", "2", dt.date(2024, 3, 1), " Alice@Example.com", "JOBS"),
        _use("w2", "A", "3", dt.date(2024, 3, 2), "alice@example.com ", "JOBS"),
        _use("w1", "A", "5", dt.date(2024, 3, 2), "alice@example.com", "SQL"),
        _use("w1", "A", "7", dt.date(2024, 3, 2), None, "JOBS"),
        _use("w1", "E", "11", dt.date(2024, 3, 2), "bob", "JOBS"),     # euros only
    ], USAGE_RECORDS)
    prices = spark.createDataFrame(PRICES, LIST_PRICES)
    got = sorted((tuple(r) for r in breakdowns.cost_by_run_as_and_product(usage, prices).collect()),
                 key=str)
    assert got == sorted([
        ("alice@example.com", "JOBS", 2, 2, Decimal("5.00"), Decimal("5.00")),
        ("alice@example.com", "SQL", 1, 1, Decimal("5.00"), Decimal("5.00")),
        (None, "JOBS", 1, 1, Decimal("7.00"), Decimal("7.00")),
    ], key=str)
