"""Breakdowns and models on hand-built usage with hand-computed results."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators import breakdowns, modeling
from ledgerloom.sources.schemas import LIST_PRICES, USAGE_RECORDS

START = dt.datetime(2024, 1, 1)


def _use(ws, sku, qty, day=0, tags=None, job=None, run=None):
    at = START + dt.timedelta(days=day)
    return ("r", "a", ws, sku, "AWS", at, at + dt.timedelta(hours=1), at.date(), "UNIT", None if qty is None else Decimal(qty), "JOBS",
            "ORIGINAL", at, (None, job, run, None, None), (None,), tags)


@pytest.fixture(scope="module")
def prices(spark):
    rows = [(sku, "AWS", currency, "UNIT", START, None, (Decimal(price), None))
            for sku, currency, price in (("one", "USD", "1"), ("two", "USD", "2"), ("two", "EUR", "3"), ("ten", "USD", "10"))]
    return spark.createDataFrame(rows, LIST_PRICES)


def _result(spark, job, prices, rows, **settings):
    return {tuple(r) for r in job(spark.createDataFrame(rows, USAGE_RECORDS), prices, **settings).collect()}


def test_cost_by_tag(spark, prices):
    rows = [_use("w", "one", "5", tags=[" Team = Red", "env=x"]), _use("w", "two", "1", tags=["team=red", "TEAM=blue", "team=RED "]),
            _use("w", "ten", "1", tags=["team"]), _use("w", "one", None, tags=None), _use("w", "none", "9", tags=["team=red"])]
    assert _result(spark, breakdowns.cost_by_tag, prices, rows) == {
        ("red", 2, Decimal("6.00"), Decimal("7.00")), ("blue", 1, Decimal("1.00"), Decimal("2.00")), (None, 2, Decimal("1.00"), Decimal("10.00"))}


def test_cost_by_job(spark, prices):
    rows = [_use("w", "one", "5", job=1, run=1), _use("w", "one", "1", 2, job=1, run=1), _use("v", "one", "1", 1, job=1, run=2),
            _use(None, "one", "1", 1, job=1), _use("w", "two", "1", job=2, run=3), _use("w", "one", "9")]
    end = lambda day: START + dt.timedelta(days=day, hours=1)
    assert _result(spark, breakdowns.cost_by_job, prices, rows) == {
        (1, "USD", 2, 2, Decimal("8.00"), Decimal("8.00"), START, end(2)),
        (2, "USD", 1, 1, Decimal("1.00"), Decimal("2.00"), START, end(0)), (2, "EUR", 1, 1, Decimal("1.00"), Decimal("3.00"), START, end(0))}


def test_top_skus_rank_unknown_costs_last(spark, prices):
    rows = [_use("w", "one", None), _use("w", "two", "-1"), _use("w", "ten", "1"), _use("v", "one", None), _use("v", "two", None),
            _use("u", "one", "2"), _use("u", "two", "1"), _use("u", "ten", None), _use(None, "one", "2")]
    assert _result(spark, breakdowns.top_skus_per_workspace, prices, rows) == {
        ("w", "ten", 1, Decimal("10.00")), ("w", "two", 2, Decimal("-2.00")), ("w", "one", 3, None), ("v", "one", 1, None), ("v", "two", 1, None),
        ("u", "one", 1, Decimal("2.00")), ("u", "two", 1, Decimal("2.00")), ("u", "ten", 3, None)}


def test_untagged_cost_is_shared_among_teams(spark, prices):
    red, blue, both = ["team=red"], ["team=blue"], ["team=red", "team=blue"]
    rows = [_use("w", "one", "2", tags=red), _use("w", "one", "2", tags=both), _use("w", "ten", "1", tags=[]), _use("w", "one", "-4", tags=["team=minus"]),
            _use("v", "one", "7", tags=None), _use("v", "one", None, tags=blue), _use(None, "one", "1", tags=blue), _use(None, "two", "1", tags=None)]
    assert _result(spark, breakdowns.shared_cost_allocation, prices, rows) == {
        ("w", "red", 3.0, 7.5, 10.5), ("w", "blue", 1.0, 2.5, 3.5), ("w", "minus", -4.0, 0.0, -4.0),
        ("v", None, 0.0, 7.0, 7.0), ("v", "blue", 0.0, 0.0, 0.0), (None, "blue", 1.0, 2.0, 3.0)}


def test_a_jump_in_cost_is_an_anomaly(spark, prices):
    # Costs of 1 and 3 in turn: mean 2, deviation 1.
    rows = [_use("w", "one", str(1 + 2 * (day % 2)), day) for day in range(28)] + [_use("w", "one", "4", 28), _use("w", "one", "30", 29)]
    found = modeling.cost_anomalies(spark.createDataFrame(rows, USAGE_RECORDS), prices).collect()
    assert [r.usage_date for r in found] == [dt.date(2024, 1, 30)]
    # The day before now counts as well, in place of the first day.
    assert found[0].baseline_mean == pytest.approx((56 - 1 + 4) / 28)


def test_a_straight_line_is_continued(spark, prices):
    rows = [_use("w", "one", str(10 + day), day) for day in range(56)] + [_use("few", "one", "1", day) for day in range(13)]
    found = modeling.daily_cost_forecast(spark.createDataFrame(rows, USAGE_RECORDS), prices, train_end=dt.date(2024, 2, 25)).collect()
    assert len(found) == 7 and {r.workspace_id for r in found} == {"w"}
    costs = sorted(float(r[-1]) for r in found)
    assert costs == pytest.approx([66.0 + i for i in range(7)])
