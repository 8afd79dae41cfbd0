"""Weekly SKU cost at the prices in force, on hand-built rows with
hand-computed results."""

import datetime as dt
from decimal import Decimal

from ledgerloom.operators import breakdowns
from ledgerloom.sources.schemas import LIST_PRICES, USAGE_RECORDS


def _price(sku, start, currency, price):
    return (sku, "AWS", currency, "UNIT", start, None, (Decimal(price), None))


def _use(record_id, sku, qty, day):
    start = dt.datetime.combine(day, dt.time(9))
    return (record_id, "a", "w1", sku, "AWS", start, start + dt.timedelta(hours=1), day, "UNIT",
            Decimal(qty), "JOBS", "ORIGINAL", start, (None, None, None, None, None), (None,), [])


PRICES = [
    _price("A", dt.datetime(2024, 1, 1), "USD", "1.00"),
    _price("A", dt.datetime(2024, 1, 15), "USD", "2.00"),    # doubles from the third week
    _price("A", dt.datetime(2023, 1, 1), "EUR", "9.00"),     # other currency: ignored
]

USAGE = [
    _use("r0", "A", "4", dt.date(2023, 12, 31)),            # before any USD price: no cost
    _use("r1", "A", "10", dt.date(2024, 1, 10)),
    _use("r1", "A", "10", dt.date(2024, 1, 10)),            # a re-delivered copy
    _use("r2", "A", "10", dt.date(2024, 1, 16)),            # same quantity at the new price
    _use("r3", "A", "5", dt.date(2024, 1, 30)),             # the week before has no usage
    _use("r4", "N", "3", dt.date(2024, 1, 9)),              # SKU without any price
]


def test_price_effect_and_gaps(spark):
    usage = spark.createDataFrame(USAGE, USAGE_RECORDS)
    prices = spark.createDataFrame(PRICES, LIST_PRICES)
    got = sorted((tuple(r) for r in breakdowns.sku_cost_week_over_week(usage, prices).collect()),
                 key=str)
    d = Decimal
    assert got == sorted([
        ("A", dt.date(2023, 12, 25), 1, d("4.00"), None, None, None, None),
        ("A", dt.date(2024, 1, 8), 1, d("10.00"), d("10.00"), None, None, None),
        ("A", dt.date(2024, 1, 15), 1, d("10.00"), d("20.00"), d("10.00"), d("10.00"), d("10.00")),
        ("A", dt.date(2024, 1, 29), 1, d("5.00"), d("10.00"), None, None, None),
        ("N", dt.date(2024, 1, 8), 1, d("3.00"), None, None, None, None),
    ], key=str)


def test_report_repricing_gap(spark):
    # The report prices every delivered row at A's newest price (2.00); time of
    # use prices each record once at the price of its week. SKU N has no price.
    usage = spark.createDataFrame(USAGE, USAGE_RECORDS)
    prices = spark.createDataFrame(PRICES, LIST_PRICES)
    got = sorted(tuple(r) for r in breakdowns.cost_report_repricing_gap(usage, prices).collect())
    d = Decimal
    assert got == [
        ("w1", dt.date(2023, 12, 25), d("8.00"), d("0.00"), d("8.00")),     # before any price
        ("w1", dt.date(2024, 1, 8), d("40.00"), d("10.00"), d("30.00")),    # copy and old price
        ("w1", dt.date(2024, 1, 15), d("20.00"), d("20.00"), d("0.00")),
        ("w1", dt.date(2024, 1, 29), d("10.00"), d("10.00"), d("0.00")),
    ]
