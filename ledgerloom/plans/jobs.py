"""Scheduled jobs that keep tables current and survive being stopped.

Every job keeps its tables and progress under a folder it is given (on a
cluster: shared storage, for example below ``spark.checkpoint.dir``), and is
written so that running it again after a crash at any point gives the same
tables as an uninterrupted run:

* ``weekly_cost_report_job`` - the cost report per Friday run, one table
  partition per run; missing runs are computed in a single pass and only
  their partitions are replaced.
* ``incremental_usage_load`` - appends newly arrived records, tracking
  progress by arrival time, never by wall clock.
* ``upsert_daily_usage`` - merges arrival batches into a daily usage table;
  a ledger of merged records makes replays change nothing.
* ``ingest_usage_records`` - reads raw files with the declared schema,
  quarantines invalid rows with reasons, writes a clean de-duplicated table.
* ``write_repaired_manifest``, ``write_accepted_manifest`` - a copy manifest
  made fit for a run, and the entries set aside.

Partition replacement uses Spark's dynamic partition overwrite, which
replaces exactly the partitions present in the written data.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import TOTAL_QUANTITY
from ..functions.schedule import as_timestamp, explode_report_runs, parse_datetime, utc_text, weekly_runs
from ..operators import inventory, manifest_repair
from ..operators.cost import report_rows, usage_totals, workspace_usage
from ..operators.pricing import price_usage
from ..session import materialize
from ..sources.schemas import USAGE_RECORDS

REPORT_TABLE_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("billing_origin_product", T.StringType()),
    T.StructField("usage_quantity", T.DecimalType(38, 2)),
    T.StructField("usage_unit", T.StringType()),
    T.StructField("usage_cost", T.DecimalType(38, 2)),
    T.StructField("currency_code", T.StringType()),
    T.StructField("cost_per_dbu", T.DecimalType(38, 2)),
    T.StructField("run_at", T.TimestampType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("run_at", T.TimestampType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder exists, through Spark's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# ------------------------------------------------------- weekly report job

def weekly_cost_report_job(spark: SparkSession, usage: DataFrame, prices: DataFrame,
                           folder: str, first_run, last_run, rerun=(), workspace_ids=None,
                           days: int = 7) -> DataFrame:
    """Write the weekly cost report of every scheduled run that is missing
    (or asked for again in ``rerun``) into ``<folder>/report``, partitioned
    by ``run_at``, and return the whole report table read back.

    A run log (``<folder>/runs``) records a run as ``pending`` before its
    partition is written and ``done`` after; only ``done`` runs count as
    present, so a stop at any point leaves the run to be redone next time,
    and a rerun replaces its partition whole. All missing runs are computed
    in one pass over usage (each row is assigned to its runs per row).
    """
    report_path, log_path = os.path.join(folder, "report"), os.path.join(folder, "runs")
    schedule = weekly_runs(first_run, last_run)
    done: set[dt.datetime] = set()
    if _exists(spark, log_path):
        done = {_naive_utc(r["at"]) for r in spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)
                .where(F.col("status") == "done").select(F.unix_micros("run_at").alias("at")).distinct().collect()}
    wanted = {parse_datetime(r) for r in rerun}
    todo = [r for r in schedule if r not in done or r in wanted]
    if todo:
        log = spark.createDataFrame([(utc_text(r),) for r in todo], "run_at string").select(
            F.col("run_at").cast("timestamp"))
        _write_partitions(log.select(F.lit("pending").alias("status"),
                                     F.current_timestamp().alias("logged_at"), "run_at"),
                          log_path, ["run_at"])
        scoped = workspace_usage(usage, workspace_ids, keep_null=True)
        assigned = explode_report_runs(scoped, todo[0], todo[-1], days).where(
            F.array_contains(F.array(*[as_timestamp(r) for r in todo]), F.col("run_at")))
        rows = report_rows(usage_totals(price_usage(assigned, prices), extra_keys=("run_at",)),
                            extra_keys=("run_at",))
        # A mark per run makes sure that a run without rows replaces its old partition too.
        marked = rows.withColumn("is_mark", F.lit(False)).unionByName(
            log.withColumn("is_mark", F.lit(True)), allowMissingColumns=True)
        _write_partitions(marked.select("is_mark", *[f.name for f in REPORT_TABLE_SCHEMA.fields]),
                          report_path, ["run_at"])
        _write_partitions(log.select(F.lit("done").alias("status"),
                                     F.current_timestamp().alias("logged_at"), "run_at"),
                          log_path, ["run_at"])
    if not _exists(spark, report_path):
        return spark.createDataFrame([], REPORT_TABLE_SCHEMA).select(
            "run_at", *[f.name for f in REPORT_TABLE_SCHEMA.fields if f.name != "run_at"])
    stored = T.StructType([T.StructField("is_mark", T.BooleanType()), *REPORT_TABLE_SCHEMA.fields])
    table = spark.read.schema(stored).parquet(report_path).where(~F.coalesce("is_mark", F.lit(False)))
    return table.select("run_at", *[f.name for f in REPORT_TABLE_SCHEMA.fields
                                    if f.name != "run_at"])


# --------------------------------------------------- incremental usage load

LOAD_COLUMNS = ("record_id", "workspace_id", "sku_name", "usage_start_time", "usage_end_time",
                "usage_quantity", "record_type", "ingestion_time")
PROGRESS_SCHEMA = T.StructType([T.StructField("loaded_through", T.TimestampType()),
                                T.StructField("committed_at", T.TimestampType())])


def _naive_utc(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def loaded_through(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The arrival time up to which usage has been loaded, if any."""
    path = os.path.join(folder, "progress")
    if not _exists(spark, path):
        return None
    row = spark.read.schema(PROGRESS_SCHEMA).parquet(path).agg(F.unix_micros(F.max("loaded_through"))).collect()
    return None if row[0][0] is None else _naive_utc(row[0][0])


def incremental_usage_load(spark: SparkSession, usage: DataFrame, folder: str,
                           through=None) -> DataFrame:
    """Append usage records that arrived since the last committed run, up
    to ``through`` (an arrival time; ``None`` means everything), to the
    table at ``<folder>/usage``. Returns the table read back.

    Only rows with ``ingestion_time`` from the recorded progress on are read
    (a filter pushed into the scan); that very time is read again, since more
    records with it can arrive after a run. Re-delivered copies collapse, and rows
    already appended by an attempt that stopped before recording progress
    are skipped by an anti join against the table's rows of the same
    arrival range only. Progress is recorded after the append commits.
    """
    table_path = os.path.join(folder, "usage")
    start = loaded_through(spark, folder)
    batch = usage.select(*LOAD_COLUMNS)
    if start is not None:
        batch = batch.where(F.col("ingestion_time") >= as_timestamp(start))
    if through is not None:
        batch = batch.where(F.col("ingestion_time") <= as_timestamp(through))
    # The arrival mark is observed on the rows read, during the append,
    # so the source range is scanned once.
    observation = Observation("usage_load_mark")
    batch = batch.observe(observation, F.unix_micros(F.max("ingestion_time")).alias("mark"))
    batch = batch.dropDuplicates(["record_id"])
    if _exists(spark, table_path):
        landed = spark.read.parquet(table_path).select("record_id", "ingestion_time")
        if start is not None:
            landed = landed.where(F.col("ingestion_time") >= as_timestamp(start))
        batch = batch.join(landed.select("record_id"), on="record_id", how="left_anti")
    batch.write.mode("append").parquet(table_path)
    # Progress is what was read, not what was asked for: rows up to ``through`` may still arrive.
    mark = observation.get.get("mark")
    if mark is not None:
        (spark.createDataFrame([(mark,)], "mark long").select(F.timestamp_micros("mark").alias("loaded_through"))
         .withColumn("committed_at", F.current_timestamp())
         .write.mode("append").parquet(os.path.join(folder, "progress")))
    if not _exists(spark, table_path):
        return usage.select(*LOAD_COLUMNS).where(F.lit(False))
    return spark.read.parquet(table_path).select(*LOAD_COLUMNS)


# ------------------------------------------------------- daily usage merge

DAILY_KEYS = ("usage_date", "workspace_id", "sku_name")
LEDGER_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("workspace_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("usage_quantity", T.DecimalType(18, 6)),
    T.StructField("usage_date", T.DateType()),
    T.StructField("batch_date", T.DateType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("quantity", TOTAL_QUANTITY),
    T.StructField("usage_date", T.DateType()),
    T.StructField("batch_date", T.DateType()),
])


def upsert_daily_usage(spark: SparkSession, usage: DataFrame, folder: str,
                       first_day: dt.date, last_day: dt.date) -> None:
    """Merge the arrival batches of days ``first_day``..``last_day`` (UTC
    date of ``ingestion_time``) into the daily usage kept under ``folder``.

    The ledger (``<folder>/ledger``) records each merged record once, and
    ``<folder>/daily`` holds the sums of each batch. Both have one partition
    per batch day, and a merge replaces those of its own days only, so a stop
    while it writes harms no other batch and merging the days again repairs
    them. Records that the ledger has under other days are not counted again.
    Several consecutive days can be merged in one pass (catching up).
    """
    ledger_path, daily_path = os.path.join(folder, "ledger"), os.path.join(folder, "daily")
    own_days = F.col("batch_date").between(F.lit(first_day), F.lit(last_day))
    arrivals = usage.withColumn("batch_date", F.to_date("ingestion_time")).where(
        own_days & F.col("usage_date").isNotNull())
    new = arrivals.groupBy("record_id").agg(
        F.min("batch_date").alias("batch_date"),
        *[F.first(c).alias(c) for c in ("workspace_id", "sku_name", "usage_quantity", "usage_date")])
    if _exists(spark, ledger_path):
        # Only the ledger's row groups of the usage dates at hand are read.
        oldest, newest = arrivals.agg(F.min("usage_date"), F.max("usage_date")).first()
        merged = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(
            ~own_days & F.col("usage_date").between(F.lit(oldest), F.lit(newest)))
        new = new.join(merged.select("usage_date", "record_id"), on=["usage_date", "record_id"], how="left_anti")
    # A mark per day (no usage date) makes sure that a day without new records is replaced too.
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("batch_date"))
    _write_partitions(new.unionByName(days, allowMissingColumns=True), ledger_path, ["batch_date"])
    written = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(own_days)
    sums = written.groupBy("batch_date", *DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("records"), F.sum("usage_quantity").cast(TOTAL_QUANTITY).alias("quantity"))
    _write_partitions(sums, daily_path, ["batch_date"])


def read_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Records and quantity per usage date, workspace and SKU over all merged batches."""
    path = os.path.join(folder, "daily")
    sums = (spark.read.schema(DAILY_SCHEMA).parquet(path) if _exists(spark, path)
            else spark.createDataFrame([], DAILY_SCHEMA))
    return sums.where(F.col("usage_date").isNotNull()).groupBy(*DAILY_KEYS).agg(
        F.sum("records").alias("records"), F.sum("quantity").cast(TOTAL_QUANTITY).alias("quantity"))


def arrival_months(usage: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """Consecutive arrival-day ranges, one per calendar month of arrival.

    Returns month boundaries only (a handful of dates), computed from the
    data's arrival span.
    """
    span = usage.agg(F.min(F.to_date("ingestion_time")), F.max(F.to_date("ingestion_time"))).collect()[0]
    if span[0] is None:
        return []
    first, last = span
    ranges, current = [], first.replace(day=1)
    while current <= last:
        nxt = (current.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        ranges.append((max(current, first), min(nxt - dt.timedelta(days=1), last)))
        current = nxt
    return ranges


# ---------------------------------------------------------------- ingestion

VALID_UNITS = ("DBU", "GB", "GB_MONTH")
CLEAN_COLUMNS = ("record_id", "workspace_id", "sku_name", "usage_start_time", "usage_end_time",
                 "usage_unit", "usage_quantity", "record_type", "ingestion_time")


def validation_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the rules a row fails, sorted."""
    start, end = F.col("usage_start_time"), F.col("usage_end_time")
    rules = [
        F.when(F.col("workspace_id").isNull(), F.lit("null_workspace")),
        F.when(start.isNull(), F.lit("null_start")),
        F.when(end.isNull(), F.lit("null_end")),
        F.when(F.col("usage_quantity").isNull(), F.lit("null_quantity")),
        F.when(start.isNotNull() & end.isNotNull() & (end <= start), F.lit("end_not_after_start")),
        F.when(~F.coalesce(F.col("usage_unit").isin(*VALID_UNITS), F.lit(False)),
               F.lit("unknown_unit")),
    ]
    return df.withColumn("reasons", F.array_sort(F.filter(F.array(*rules), lambda r: r.isNotNull())))


def ingest_usage_records(spark: SparkSession, raw_path: str, folder: str) -> DataFrame:
    """Load raw usage files with the declared schema; write every invalid
    row (copies included) with its reasons to ``<folder>/quarantine`` and
    one row per valid record to ``<folder>/clean``. Both are rewritten
    whole, so a rerun over the same files gives the same tables. Returns
    the clean table read back.

    Each output is a filtered scan of the raw files (the validation is a
    per-row projection), so no intermediate copy of the input is kept.
    """
    checked = validation_reasons(spark.read.schema(USAGE_RECORDS).parquet(raw_path))
    clean_path, quarantine_path = os.path.join(folder, "clean"), os.path.join(folder, "quarantine")
    (checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path))
    (checked.where(F.size("reasons") == 0).drop("reasons").dropDuplicates(["record_id"])
     .write.mode("overwrite").parquet(clean_path))
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


# ------------------------------------------------------------ copy manifests

def write_repaired_manifest(spark: SparkSession, manifest: DataFrame, tables: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/manifest``, the manifest with its broken names put right,
    and ``<folder>/quarantine``, the entries for which no listed table is near
    enough. Returns the suggestions (see ``manifest_repair.repair_manifest``)."""
    repairs = materialize(manifest_repair.repair_manifest(manifest, tables))
    repaired, lost = manifest_repair.corrected_manifest(manifest, repairs)
    repaired.write.mode("errorifexists").parquet(os.path.join(folder, "manifest"))
    lost.write.mode("errorifexists").parquet(os.path.join(folder, "quarantine"))
    return repairs


def write_accepted_manifest(spark: SparkSession, manifest: DataFrame, tables: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/manifest``, the entries that a copy can take as they are,
    and ``<folder>/quarantine``, the flagged ones with their ``issues``. Returns
    the issues (see ``inventory.manifest_validation``)."""
    issues = materialize(inventory.manifest_validation(manifest, tables))
    entries = inventory.distinct_entries(manifest)
    entries.join(issues, "entry_id", "left_anti").select(manifest.columns).write.mode("errorifexists").parquet(os.path.join(folder, "manifest"))
    entries.join(issues.select("entry_id", "issues"), "entry_id").write.mode("errorifexists").parquet(os.path.join(folder, "quarantine"))
    return issues
