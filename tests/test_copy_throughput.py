"""Copy throughput by table size class on hand-built events and listings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import replication_log
from ledgerloom.sources.schemas import CATALOG_TABLES, COPY_EVENTS

T0 = dt.datetime(2024, 3, 1, 12)


def _table(table_id, estimated_rows):
    return (table_id, "src", "s", f"t{table_id}", "MANAGED", "PARQUET", "o", None, [],
            estimated_rows, T0, T0, T0)


def _event(event_id, run_id, table_id, kind, seconds, rows=None):
    return (event_id, run_id, "copy_catalog", table_id, "dst", "s", kind,
            T0 + dt.timedelta(seconds=seconds), rows, None)


def test_size_class_boundaries(spark):
    values = [0, 1, 9, 10, 99, 100, 999, 1000, 10 ** 12, None, -5]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [r[0] for r in df.select(replication_log.size_class(F.col("n"))).collect()]
    assert got == [0, 1, 1, 10, 10, 100, 100, 1000, 10 ** 12, None, None]


def test_throughput_per_class(spark):
    tables = spark.createDataFrame(
        [_table(1, 1000), _table(2, 999), _table(3, 0), _table(4, None), _table(6, 5)],
        CATALOG_TABLES)
    events = spark.createDataFrame([
        _event(1, 1, 1, "started", 0), _event(2, 1, 1, "copied", 10, 500),
        _event(2, 1, 1, "copied", 10, 500),                    # a repeated delivery
        _event(3, 2, 1, "started", 0), _event(4, 2, 1, "copied", 0, 7),   # zero duration
        _event(5, 1, 2, "started", 0), _event(6, 1, 2, "copied", 4, 40),
        _event(7, 1, 3, "started", 0), _event(8, 1, 3, "copied", 2, 0),
        _event(9, 1, 4, "started", 0), _event(10, 1, 4, "copied", 5, 10),
        _event(11, 1, 5, "started", 0), _event(12, 1, 5, "copied", 5, 20),  # not listed
        _event(13, 1, 6, "started", 0),                        # never copied
    ], COPY_EVENTS)
    got = {r.size_from: r for r in
           replication_log.copy_throughput_by_table_size(events, tables).collect()}
    assert set(got) == {0, 100, 1000, None}
    want = {0: (1, 1, 0, 0, 2.0, 0.0), 100: (1, 1, 0, 40, 4.0, 10.0),
            1000: (2, 1, 1, 500, 10.0, 50.0), None: (2, 2, 0, 30, 10.0, 3.0)}
    for size, (copies, n_tables, untimed, rows, seconds, rate) in want.items():
        r = got[size]
        assert (r.copies, r.tables, r.untimed_copies, r.rows_written) == (copies, n_tables, untimed,
                                                                           rows)
        assert r.seconds == pytest.approx(seconds)
        assert r.rows_per_second == pytest.approx(rate)


def test_retry_outcomes(spark):
    events = spark.createDataFrame([
        _event(1, 1, 1, "failed", 0), _event(2, 2, 1, "copied", 100, 5),     # recovered
        _event(3, 1, 2, "copied", 0, 5), _event(4, 2, 2, "failed", 50),
        _event(5, 3, 2, "failed", 80), _event(5, 3, 2, "failed", 80),        # repeated delivery
        _event(6, 1, 3, "copied", 5, 5), _event(7, 1, 3, "failed", 10),      # copy came first
        _event(8, 1, 4, "copied", 5, 5),                                     # never failed
        _event(9, 1, None, "failed", 5),                                     # no table
    ], COPY_EVENTS)
    got = {r.table_id: r for r in replication_log.copy_retry_outcomes(events).collect()}
    assert set(got) == {1, 2, 3}
    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)
    assert (got[1].failed_runs, got[1].copied_after_at, got[1].recovered) == (1, at(100), True)
    assert (got[2].failed_runs, got[2].first_failed_at, got[2].last_failed_at,
            got[2].recovered) == (2, at(50), at(80), False)
    assert (got[3].copied_after_at, got[3].recovered) == (None, False)
