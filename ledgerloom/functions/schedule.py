"""Report windows and weekly run schedules.

A weekly report run at time ``R`` covers usage that started strictly after
midnight of the date ``R - days`` (in the session time zone) and ended
strictly before ``R``. Because a run at 06:00 starts its window at midnight,
consecutive weekly windows overlap by six hours, and usage spanning those
six hours falls in neither report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK = dt.timedelta(days=7)
WEEK_SECONDS = 7 * 24 * 3600


def as_timestamp(value) -> Column:
    """A timestamp column from a Python datetime, an ISO string or a Column.

    ``None`` means the query start time, fixed once per query by Spark.
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(utc_text(value)).cast("timestamp")


def utc_text(value) -> str:
    """A datetime or ISO string as text with its zone. Without a zone it is
    UTC, whatever the zone of the machine."""
    value = parse_datetime(value)
    return (value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)).isoformat()


def window_start(run_at: Column, days: int) -> Column:
    """Midnight of (the date of ``run_at`` minus ``days``)."""
    return F.date_sub(F.to_date(run_at), days).cast("timestamp")


def in_report_window(start: Column, end: Column, run_at: Column, days: int) -> Column:
    """Both bounds strict; a null start or end is never in a window."""
    return (start > window_start(run_at, days)) & (end < run_at)


def parse_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def weekly_runs(first_run, last_run) -> list[dt.datetime]:
    """Run times ``first_run + k weeks`` up to and including ``last_run``.

    The list is small (one entry per scheduled week) and is only used to
    describe a schedule, never to loop over data.
    """
    first, last = parse_datetime(first_run), parse_datetime(last_run)
    runs = []
    current = first
    while current <= last:
        runs.append(current)
        current += WEEK
    return runs


def _candidate_bounds(start: Column, end: Column, first: dt.datetime, n_runs: int, days: int):
    """The first and last run index whose window can hold a row.

    Runs are ``first + k weeks``. Membership needs ``end < run`` and
    ``start > midnight(date(run) - days)``; the latter bound is at least
    ``run - (days + 1) days``, so only indexes ``k`` in
    ``[floor((end - first) / week), ceil((start + (days + 1) days - first) /
    week)]``, clipped to the schedule, can qualify.
    """
    week_us = WEEK_SECONDS * 1_000_000
    day_us = 86_400 * 1_000_000
    first_us = F.unix_micros(as_timestamp(first))
    start_us, end_us = F.unix_micros(start), F.unix_micros(end)
    lo = F.greatest(F.floor((end_us - first_us) / F.lit(week_us)).cast("long"), F.lit(0).cast("long"))
    hi = F.least(F.ceil((start_us + F.lit((days + 1) * day_us) - first_us) / F.lit(week_us)).cast("long"),
                 F.lit(n_runs - 1).cast("long"))
    return lo, hi, first_us, week_us


def _schedule_arrays(first: dt.datetime, n_runs: int, days: int):
    """Run times and their window starts as literal arrays indexed by run.

    Both are constant expressions (the schedule is a handful of weeks), so
    Catalyst folds them once per query and each row only indexes into them.
    """
    runs = [as_timestamp(first + k * WEEK) for k in range(n_runs)]
    return F.array(*runs), F.array(*[window_start(r, days) for r in runs])


def explode_report_runs(df: DataFrame, first_run, last_run, days: int = 7,
                        start: str = "usage_start_time", end: str = "usage_end_time") -> DataFrame:
    """One row per (row, weekly run whose report window holds it), in a
    ``run_at`` column; rows in no window drop out.

    Each row's few candidate runs are generated from its own times with
    ``explode(sequence(lo, hi))`` and then tested exactly against the
    run's precomputed time and window start - a narrow, code-generated
    transformation with no join against a table of run times and no
    shuffle.
    """
    first = parse_datetime(first_run)
    n_runs = len(weekly_runs(first, last_run))
    if n_runs == 0:
        return df.where(F.lit(False)).withColumn("run_at", F.lit(None).cast("timestamp"))
    s, e = F.col(start), F.col(end)
    lo, hi, _, _ = _candidate_bounds(s, e, first, n_runs, days)
    run_times, window_starts = _schedule_arrays(first, n_runs, days)
    # Constant bounds of the whole schedule, which reach the scan.
    scheduled = (s > window_start(as_timestamp(first), days)) & (e < as_timestamp(first + (n_runs - 1) * WEEK))
    candidates = (df.where(scheduled)
                  .withColumn("_lo", lo).withColumn("_hi", hi)
                  .where(F.col("_lo") <= F.col("_hi"))
                  .withColumn("_k", F.explode(F.sequence(F.col("_lo"), F.col("_hi")).cast("array<int>")))
                  .withColumn("run_at", F.get(run_times, F.col("_k")))
                  .withColumn("_from", F.get(window_starts, F.col("_k"))))
    return (candidates.where((s > F.col("_from")) & (e < F.col("run_at")))
            .drop("_lo", "_hi", "_k", "_from"))


def report_runs(start: Column, end: Column, first_run, last_run, days: int = 7) -> Column:
    """The weekly run times whose report window holds a row, as an array
    (ascending), for per-row questions such as "first run" or "how many
    runs". Same candidate generation as ``explode_report_runs``, tested
    inside one JVM expression; a null bound or no qualifying run gives an
    empty array.
    """
    first = parse_datetime(first_run)
    n_runs = len(weekly_runs(first, last_run))
    if n_runs == 0:
        return F.array().cast("array<timestamp>")
    lo, hi, first_us, week_us = _candidate_bounds(start, end, first, n_runs, days)
    candidates = F.transform(F.sequence(lo, hi),
                             lambda k: F.timestamp_micros(first_us + k * F.lit(week_us)))
    members = F.filter(candidates, lambda run: in_report_window(start, end, run, days))
    return (F.when(start.isNull() | end.isNull() | (lo > hi), F.array().cast("array<timestamp>"))
            .otherwise(members))
