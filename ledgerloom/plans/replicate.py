"""Catalog replication jobs: clone a catalog, copy a catalog, copy the tables
of a manifest, and verify a replica.

Each job lists what to move (names only reach the driver), creates target
schemas, then moves one table at a time as a Spark job (scan -> write, no
shuffle) through the staged swap of ``sinks.overwrite_table``. The outcome
of every table is returned as a report DataFrame:

    source_catalog, source_schema, table_name, target_catalog,
    target_schema, status (copied | failed | skipped), row_count, error

Failure policies differ by job: ``clone_catalog`` stops at the first failed
table and raises (earlier clones stay), ``copy_catalog`` skips a failed
table and goes on, and ``copy_tables`` gives up on the rest of a source
schema after a failure. Reruns replace each target whole and so give the
same result; tables that exist only in the target are left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
import threading
from collections import deque
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.catalog import CatalogBinding
from ..sources.sinks import TableName, clone_table, overwrite_table, stage_table
from ..sources.versions import replace_version

REPORT_SCHEMA = T.StructType([
    T.StructField("source_catalog", T.StringType()),
    T.StructField("source_schema", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("target_catalog", T.StringType()),
    T.StructField("target_schema", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])

EXCLUDED_SCHEMAS = ("information_schema",)


class ReplicationError(RuntimeError):
    """A job stopped; ``report`` holds the rows reported so far."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


@dataclass
class Outcome:
    source_catalog: str
    source_schema: str | None
    table_name: str | None
    target_catalog: str
    target_schema: str | None
    status: str
    row_count: int | None = None
    error: str | None = None

    def row(self) -> tuple:
        return (self.source_catalog, self.source_schema, self.table_name, self.target_catalog,
                self.target_schema, self.status, self.row_count, self.error)


@dataclass
class Report:
    outcomes: list[Outcome] = field(default_factory=list)

    def add(self, outcome: Outcome) -> None:
        self.outcomes.append(outcome)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([o.row() for o in self.outcomes], REPORT_SCHEMA)


def _error_text(exc: BaseException) -> str:
    """The whole message: the cause of a Spark failure stands in its last lines."""
    return str(exc).strip() or type(exc).__name__


def _target(binding: CatalogBinding, schema: str, table: str) -> TableName:
    ident_ns = binding.namespace(schema)
    table_part = binding.stored_name(table)
    return TableName(binding.spark_catalog, ident_ns, table_part)


def rename_schema(schema: str) -> str:
    """Target schema name of a copied schema: backslashes become ``_``."""
    return schema.replace("\\", "_")


def _listed_tables(spark: SparkSession, source: CatalogBinding, report: Report,
                   target: CatalogBinding, rename: Callable[[str], str],
                   exclude: Iterable[str]) -> list[tuple[str, list[str]]] | None:
    """Schemas and their tables; a failed schema listing ends the job with
    one failed row, a schema whose tables cannot be listed gets one of its
    own and the others go on."""
    try:
        schemas = source.list_schemas(spark)
    except Exception as exc:  # the catalog itself is unreadable
        report.add(Outcome(source.name, None, None, target.name, None, "failed", None,
                           _error_text(exc)))
        return None
    excluded = set(exclude)
    plan = []
    for schema in schemas:
        if schema in excluded or rename(schema) in excluded:
            continue
        try:
            tables = source.list_tables(spark, schema)
        except Exception as exc:
            report.add(Outcome(source.name, schema, None, target.name, rename(schema), "failed", None,
                               _error_text(exc)))
            tables = []
        plan.append((schema, tables))
    return plan


def clone_catalog(spark: SparkSession, source: CatalogBinding, target: CatalogBinding,
                  exclude_schemas: Iterable[str] = EXCLUDED_SCHEMAS) -> DataFrame:
    """Clone every table of every schema of ``source`` into the same-named
    schema of ``target``, keeping partitioning, comment and properties.

    Every source schema (empty ones included) is created in the target.
    The first failed table is reported and the job raises
    ``ReplicationError`` with the report so far; earlier clones stay.
    """
    report = Report()
    plan = _listed_tables(spark, source, report, target, lambda s: s, exclude_schemas)
    if plan is None:
        return report.to_df(spark)
    for schema, _ in plan:
        target.create_schema(spark, schema)
    for schema, tables in plan:
        for table in tables:
            try:
                rows = clone_table(spark, source.table_ident(schema, table),
                                   _target(target, schema, table))
            except Exception as exc:
                report.add(Outcome(source.name, schema, table, target.name, schema, "failed",
                                   None, _error_text(exc)))
                raise ReplicationError(f"clone of {schema}.{table} failed",
                                       report.to_df(spark)) from exc
            report.add(Outcome(source.name, schema, table, target.name, schema, "copied", rows))
    return report.to_df(spark)


def copy_table(spark: SparkSession, source_ident: str, target: TableName,
               fmt: str = "parquet", read_options: dict | None = None, keep_versions: bool = False) -> int:
    """Read a whole table and create or replace the target with its rows and
    schema; with ``keep_versions`` in one atomic step that can be undone (see
    ``sources.versions``). ``read_options`` reach the source reader (for example the
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``
    split of a JDBC table, so that a foreign table is read in parallel).
    ``predicates`` among them is a list of SQL conditions that share out the
    rows; each part is then read with its own filter, pushed to the source."""
    options = dict(read_options or {})
    predicates = options.pop("predicates", None) or ["true"]
    rows = reduce(DataFrame.unionAll, [spark.read.options(**options).table(source_ident).where(p) for p in predicates])
    return (replace_version if keep_versions else overwrite_table)(rows, target, fmt=fmt)


def check_targets(pairs: list[tuple[str, str, str, str]], source: CatalogBinding,
                  target: CatalogBinding) -> None:
    """Reject colliding targets and a target that is also a source, before
    any write. ``pairs`` are (source schema, table, target schema, table);
    target catalogs fold case, so names collide case-insensitively."""
    seen: dict[tuple[str, str], tuple[str, str]] = {}
    for s_schema, s_table, t_schema, t_table in pairs:
        key = (t_schema.lower(), t_table.lower())
        if key in seen:
            raise ReplicationError(
                f"{s_schema}.{s_table} and {seen[key][0]}.{seen[key][1]} both copy to "
                f"{t_schema}.{t_table}")
        seen[key] = (s_schema, s_table)
        if source.table_ident(s_schema, s_table) == target.table_ident(t_schema, t_table):
            raise ReplicationError(f"{s_schema}.{s_table} would be copied onto itself")


def copy_catalog(spark: SparkSession, source: CatalogBinding, target: CatalogBinding,
                 exclude_schemas: Iterable[str] = EXCLUDED_SCHEMAS, fmt: str = "parquet",
                 parallelism: int = 4,
                 read_options: dict | Callable[[str, str], dict | None] | None = None,
                 keep_versions: bool = False) -> DataFrame:
    """Copy every table of a foreign or shared catalog into a managed one.

    Target schema names replace backslashes with ``_``; ``information_schema``
    is skipped after renaming. Colliding targets, or a target equal to its
    source, raise before anything is written. A table that fails is
    reported with its error and the others are still copied. Up to
    ``parallelism`` tables are copied at once (each is its own Spark job).

    ``read_options`` go to the reader of every table, or are a function of
    the source schema and table that gives each table its own, for example
    the split column that lets a large foreign table be read in parallel.
    With ``keep_versions`` each target is replaced in one atomic step, and
    its earlier versions can be read and restored.
    """
    report = Report()
    plan = _listed_tables(spark, source, report, target, rename_schema, exclude_schemas)
    if plan is None:
        return report.to_df(spark)
    pairs = [(s, t, rename_schema(s), t) for s, tables in plan for t in tables]
    check_targets(pairs, source, target)
    for schema, _ in plan:
        target.create_schema(spark, rename_schema(schema))

    def run(pair):
        s_schema, table, t_schema, _ = pair
        try:
            options = read_options(s_schema, table) if callable(read_options) else read_options
            rows = copy_table(spark, source.table_ident(s_schema, table),
                              _target(target, t_schema, table), fmt, options, keep_versions)
            return Outcome(source.name, s_schema, table, target.name, t_schema, "copied", rows)
        except Exception as exc:
            return Outcome(source.name, s_schema, table, target.name, t_schema, "failed", None,
                           _error_text(exc))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for outcome in pool.map(run, pairs):
            report.add(outcome)
    return report.to_df(spark)


def copy_foreign_table(spark: SparkSession, source: CatalogBinding, schema: str, table: str,
                       target: CatalogBinding, split_column: str | None = None,
                       num_partitions: int = 1, fmt: str = "parquet") -> DataFrame:
    """Copy one table of a foreign catalog (for example a database mounted
    with ``sources.foreign.jdbc_catalog_conf``) into the managed target,
    renaming a backslash schema. With ``split_column`` the source is read
    in ``num_partitions`` parallel range queries. Returns a one-row report.
    """
    from ..sources.foreign import split_read_options

    ident = source.table_ident(schema, table)
    target_schema = rename_schema(schema)
    report = Report()
    try:
        options = (split_read_options(spark, ident, split_column, num_partitions)
                   if split_column else None)
        target.create_schema(spark, target_schema)
        rows = copy_table(spark, ident, _target(target, target_schema, table), fmt, options)
        report.add(Outcome(source.name, schema, table, target.name, target_schema, "copied", rows))
    except Exception as exc:
        report.add(Outcome(source.name, schema, table, target.name, target_schema, "failed", None,
                           _error_text(exc)))
    return report.to_df(spark)


# ------------------------------------------------------------- manifests

MANIFEST_REPORT_SCHEMA = T.StructType([T.StructField("entry_id", T.LongType()), *REPORT_SCHEMA])


@dataclass(frozen=True)
class ManifestEntry:
    entry_id: int
    position: int
    source_catalog: str
    source_schema: str
    table_name: str
    target_catalog: str | None
    # Where it differs from the source schema.
    target_schema: str | None = None


def manifest_entries(manifest: DataFrame, manifest_name: str) -> list[ManifestEntry]:
    """The entries of one manifest, one per ``entry_id``, in position order.

    A manifest is a list of table names a user wrote; only those names
    reach the driver, never table data.
    """
    rows = (manifest.where(F.col("manifest_name") == manifest_name)
            .dropDuplicates(["entry_id"])
            .select("entry_id", "position", "source_catalog", "source_schema", "table_name",
                    "target_catalog")
            .orderBy("position", "entry_id").collect())
    return [ManifestEntry(*r) for r in rows]


def default_manifest(manifest: DataFrame) -> str | None:
    """Among manifests with every target mapped, the one with the most
    entries (ties to the smallest name)."""
    ranked = (manifest.groupBy("manifest_name")
              .agg(F.count_distinct("entry_id").alias("n"),
                   F.count(F.when(F.col("target_catalog").isNull(), True)).alias("unmapped"))
              .where(F.col("unmapped") == 0)
              .orderBy(F.col("n").desc(), F.col("manifest_name").asc())
              .limit(1).collect())
    return ranked[0]["manifest_name"] if ranked else None


def copy_tables(spark: SparkSession, entries: list[ManifestEntry],
                resolve: Callable[[str], CatalogBinding], fmt: str = "parquet",
                parallelism: int = 4) -> DataFrame:
    """Copy the tables a manifest names, in manifest order.

    Entries are grouped by source catalog and schema. An entry first creates
    its target schema, then copies its table; the first failure marks every
    later entry of the group ``skipped``. Each target is the entry's target
    catalog with the same schema and table name. An entry without a target
    catalog makes the job raise before any write. A source must exist exactly
    as written (no trimming or case folding).

    Up to ``parallelism`` tables are written at once (each is its own Spark
    job), those of one group too: they are written beside their targets and
    swapped in one after another, so that nothing after a failure is replaced.
    Groups that write the same table, or read one that another writes, take
    turns in the manifest's order.
    """
    unmapped = [e.entry_id for e in entries if e.target_catalog is None]
    if unmapped:
        raise ReplicationError(f"entries without a target catalog: {unmapped}")
    sources = {catalog: resolve(catalog) for catalog in dict.fromkeys(e.source_catalog for e in entries)}
    parallelism = max(1, parallelism)

    schema_locks: dict[tuple[str, str], threading.Lock] = {}
    guard = threading.Lock()

    def create_target_schema(target: CatalogBinding, catalog: str, schema: str) -> None:
        with guard:
            lock = schema_locks.setdefault((catalog, schema), threading.Lock())
        with lock:
            target.create_schema(spark, schema)

    def run(turns: list[ManifestEntry]) -> list[tuple]:
        rows: list[tuple] = []
        failed: set[tuple[str, str]] = set()
        # Entries whose tables are being written, oldest first.
        ahead: deque[tuple[ManifestEntry, Future]] = deque()

        def report(e: ManifestEntry, status: str, count: int | None = None, error: str | None = None) -> None:
            rows.append((e.entry_id, e.source_catalog, e.source_schema, e.table_name, e.target_catalog,
                         e.target_schema or e.source_schema, status, count, error))

        def finish(most: int = 0) -> None:
            """Swap in the oldest tables until at most ``most`` are left."""
            while len(ahead) > most:
                e, written = ahead.popleft()
                try:
                    staged = written.result()
                    if _group(e) in failed:
                        staged.discard()
                    else:
                        report(e, "copied", staged.swap_in())
                        continue
                except Exception as exc:
                    if _group(e) not in failed:
                        failed.add(_group(e))
                        report(e, "failed", None, _error_text(exc))
                        continue
                report(e, "skipped")

        for e in turns:
            finish(0 if _source_key(e) in {_target_key(other) for other, _ in ahead} else parallelism - 1)
            if _group(e) in failed:
                finish()
                report(e, "skipped")
                continue
            try:
                source, target, goal = sources[e.source_catalog], resolve(e.target_catalog), e.target_schema or e.source_schema
                create_target_schema(target, e.target_catalog, goal)
                if not source.table_exists(spark, e.source_schema, e.table_name):
                    raise LookupError(f"table {e.source_catalog}.{e.source_schema}.{e.table_name} does not exist")
                rows_of_source = spark.read.table(source.table_ident(e.source_schema, e.table_name))
                ahead.append((e, writers.submit(stage_table, rows_of_source, _target(target, goal, e.table_name), fmt)))
            except Exception as exc:
                finish()
                if _group(e) in failed:
                    report(e, "skipped")
                else:
                    failed.add(_group(e))
                    report(e, "failed", None, _error_text(exc))
        finish()
        return rows

    with ThreadPoolExecutor(parallelism) as writers, ThreadPoolExecutor(parallelism) as pool:
        rows = [row for part in pool.map(run, _independent_parts(entries)) for row in part]
    return spark.createDataFrame(rows, MANIFEST_REPORT_SCHEMA)


def _group(e: ManifestEntry) -> tuple[str, str]:
    return e.source_catalog, e.source_schema


def _source_key(e: ManifestEntry) -> tuple[str, str, str]:
    return e.source_catalog, e.source_schema.lower(), e.table_name.lower()


def _target_key(e: ManifestEntry) -> tuple[str, str, str]:
    return e.target_catalog, (e.target_schema or e.source_schema).lower(), e.table_name.lower()


def _independent_parts(entries: list[ManifestEntry]) -> list[list[ManifestEntry]]:
    """The entries group by group, in parts that can be copied at the same
    time: no part writes a table that another one reads or writes."""
    groups: dict[tuple[str, str], list[ManifestEntry]] = {}
    for e in entries:
        groups.setdefault(_group(e), []).append(e)
    part_of = {group: group for group in groups}

    def part(group: tuple[str, str]) -> tuple[str, str]:
        while part_of[group] != group:
            part_of[group] = group = part_of[part_of[group]]
        return group

    written: dict[tuple[str, str, str], tuple[str, str]] = {}
    for e in entries:
        part_of[part(_group(e))] = part(written.setdefault(_target_key(e), _group(e)))
    for e in entries:
        if _source_key(e) in written:
            part_of[part(_group(e))] = part(written[_source_key(e)])
    parts: dict[tuple[str, str], list[ManifestEntry]] = {}
    for group, members in groups.items():
        parts.setdefault(part(group), []).extend(members)
    return list(parts.values())


def resume_copy(spark: SparkSession, plan: DataFrame, resolve: Callable[[str], CatalogBinding],
                fmt: str = "parquet", parallelism: int = 4) -> DataFrame:
    """Copy the tables that stopped runs left unfinished, each once.

    ``plan`` is that of ``replication_log.resume_copy_plan``. Tables go to the
    catalog and schema that their run had, under the rules of ``copy_tables``.
    Tables that are no longer listed can't be copied and are left out; their
    ``table_catalog`` in the plan is null. ``entry_id`` in the report is the
    table's id.
    """
    names = ["table_id", "table_catalog", "table_schema", "table_name", "target_catalog", "target_schema"]
    rows = plan.where("table_catalog is not null").select(names).distinct().orderBy(names).collect()
    entries = [ManifestEntry(r[0], i, r[1], r[2], r[3], r[4], r[5]) for i, r in enumerate(rows)]
    return copy_tables(spark, entries, resolve, fmt, parallelism)


# ------------------------------------------------------------ verification

VERIFY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("target_rows", T.LongType()),
    T.StructField("missing_rows", T.LongType()),
    T.StructField("extra_rows", T.LongType()),
    T.StructField("matches", T.BooleanType()),
])


def _comparable(df: DataFrame) -> DataFrame:
    """Maps cannot be grouped; compare them as key-sorted entry arrays."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def compare_tables(source: DataFrame, target: DataFrame) -> dict:
    """Row counts and multiset differences of two tables, by column name.

    One grouped aggregation over the union of both sides: each distinct row
    gets its count on either side, and the positive differences are the
    missing and extra rows. Repeated rows are matched as often as they
    occur; nulls match nulls. Hot duplicate rows are pre-aggregated on the
    map side like any other group.
    """
    s_fields = {f.name: f.dataType for f in source.schema.fields}
    t_fields = {f.name: f.dataType for f in target.schema.fields}
    same_schema = list(s_fields.items()) == list(t_fields.items()) or (
        s_fields == t_fields)
    names = list(s_fields)
    aligned = target.select(*[
        (F.col(n).try_cast(s_fields[n]) if n in t_fields else F.lit(None).cast(s_fields[n])).alias(n)
        for n in names])
    both = (_comparable(source).withColumn("_side", F.lit(1))
            .unionByName(_comparable(aligned).withColumn("_side", F.lit(-1))))
    per_row = both.groupBy(*names).agg(
        F.count(F.when(F.col("_side") == 1, True)).alias("_s"),
        F.count(F.when(F.col("_side") == -1, True)).alias("_t"))
    totals = per_row.agg(
        F.sum("_s").alias("source_rows"), F.sum("_t").alias("target_rows"),
        F.sum(F.greatest(F.col("_s") - F.col("_t"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("_t") - F.col("_s"), F.lit(0))).alias("extra_rows")).collect()[0]
    out = {k: int(totals[k] or 0) for k in ("source_rows", "target_rows", "missing_rows",
                                             "extra_rows")}
    if set(t_fields) - set(s_fields):
        out["extra_rows"] = max(out["extra_rows"], out["target_rows"])
    out["matches"] = bool(same_schema and out["missing_rows"] == 0 and out["extra_rows"] == 0)
    return out


def verify_replica(spark: SparkSession, source: CatalogBinding, target: CatalogBinding,
                   schema: str, target_schema: str | None = None) -> DataFrame:
    """Per table of a source schema: row counts on both sides, rows missing
    from and extra in the target, and whether the copy matches."""
    target_schema = target_schema or schema
    rows = []
    for table in source.list_tables(spark, schema):
        src = spark.read.table(source.table_ident(schema, table))
        if not target.table_exists(spark, target_schema, table):
            n = src.count()
            rows.append((table, n, 0, n, 0, False))
            continue
        tgt = spark.read.table(target.table_ident(target_schema, table))
        result = compare_tables(src, tgt)
        rows.append((table, result["source_rows"], result["target_rows"], result["missing_rows"],
                     result["extra_rows"], result["matches"]))
    return spark.createDataFrame(rows, VERIFY_SCHEMA)
