"""Writing managed tables: create-or-replace with a staged swap, and clones.

``df.write.mode("overwrite").saveAsTable(t)`` first drops ``t``; if the
write then fails, the old table is gone. ``overwrite_table`` instead writes
a uniquely named staging table next to the target and swaps it in by
renames only after the write succeeded:

    write staging -> rename target to backup -> rename staging to target
    -> drop backup            (on a failed second rename: backup -> target)

The swap is not atomic across the two renames, so one writer per target is
assumed. Row counts come from ``DataFrame.observe`` during the write, so a
copy reads its source once.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .catalog import qualified, table_exists


@dataclass(frozen=True)
class TableName:
    """A table address: optional Spark catalog, one namespace, a table."""

    catalog: str | None
    namespace: str
    table: str

    @property
    def ident(self) -> str:
        return qualified(self.catalog, self.namespace, self.table)

    def sibling(self, table: str) -> "TableName":
        return TableName(self.catalog, self.namespace, table)


def _rename(spark: SparkSession, src: TableName, dst: TableName, partitioned: bool) -> None:
    # The destination is given as namespace.table: some catalogs reject a
    # three-part rename target.
    spark.sql(f"ALTER TABLE {src.ident} RENAME TO {qualified(dst.namespace, dst.table)}")
    if partitioned:
        _resync_partitions(spark, dst)


def _resync_partitions(spark: SparkSession, name: TableName) -> None:
    """Point a renamed partitioned table's partitions at its new folder.

    A rename moves a managed table's files, but partition entries in the
    session catalog keep their old locations until they are synchronised.
    Catalogs that track partitions themselves reject the repair command;
    their tables need only the refresh.
    """
    try:
        spark.sql(f"MSCK REPAIR TABLE {name.ident} SYNC PARTITIONS")
    except AnalysisException:
        pass
    spark.sql(f"REFRESH TABLE {name.ident}")


def _drop(spark: SparkSession, name: TableName) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name.ident}")


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class StagedTable:
    """Rows written beside ``target``, which is still as it was."""

    spark: SparkSession
    staging: TableName
    target: TableName
    partitioned: bool
    rows: int

    def swap_in(self) -> int:
        """Put the rows in the target's place; returns their number."""
        spark, staging, target = self.spark, self.staging, self.target
        if not table_exists(spark, target.ident):
            _rename(spark, staging, target, self.partitioned)
            return self.rows
        backup = target.sibling(f"{target.table}__backup_{uuid.uuid4().hex[:12]}".lower())
        old_partitioned = bool(_describe(spark, target.ident).get("partition_columns"))
        _rename(spark, target, backup, old_partitioned)
        try:
            _rename(spark, staging, target, self.partitioned)
        except Exception:
            _rename(spark, backup, target, old_partitioned)
            self.discard()
            raise
        _drop(spark, backup)
        return self.rows

    def discard(self) -> None:
        _drop(self.spark, self.staging)


def stage_table(df: DataFrame, target: TableName, fmt: str = "parquet",
                partition_by: list[str] | None = None, comment: str | None = None,
                properties: dict[str, str] | None = None) -> StagedTable:
    """Write ``df`` to a new table beside ``target``, to be swapped in or
    discarded. If the write fails, the new table is dropped."""
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging = target.sibling(f"{target.table}__staging_{token}".lower())
    observation = Observation(f"rows_{token}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(staging.ident)
        if comment is not None:
            spark.sql(f"COMMENT ON TABLE {staging.ident} IS {_sql_string(comment)}")
        if properties:
            props = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items())
            spark.sql(f"ALTER TABLE {staging.ident} SET TBLPROPERTIES ({props})")
    except Exception:
        _drop(spark, staging)
        raise
    return StagedTable(spark, staging, target, bool(partition_by), int(observation.get.get("rows", 0)))


def overwrite_table(df: DataFrame, target: TableName, fmt: str = "parquet",
                    partition_by: list[str] | None = None, comment: str | None = None,
                    properties: dict[str, str] | None = None) -> int:
    """Create or replace ``target`` with ``df``'s rows and schema.

    Returns the number of rows written. If the write fails, the previous
    target stays readable with its previous contents, and the staging
    table this call created is dropped.
    """
    return stage_table(df, target, fmt, partition_by, comment, properties).swap_in()


def _describe(spark: SparkSession, ident: str) -> dict:
    try:
        return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {ident} AS JSON").collect()[0][0])
    except Exception:
        return {}


def table_location(spark: SparkSession, ident: str) -> str:
    """The folder of a table's files."""
    return _describe(spark, ident)["location"].rstrip("/")


# Properties Spark maintains itself; a clone gets its own.
_SYSTEM_PROPERTIES = ("transient_lastDdlTime", "spark.sql.", "option.", "is_managed_location")


def table_metadata(spark: SparkSession, ident: str) -> dict:
    """Format, partition columns, comment and user properties of a table.

    Catalogs that cannot describe a table (for example JDBC tables) yield
    an empty description: such a clone keeps rows and schema only.
    """
    desc = _describe(spark, ident)
    props = {k: v for k, v in (desc.get("table_properties") or {}).items()
             if not k.startswith(_SYSTEM_PROPERTIES)}
    provider = (desc.get("provider") or "parquet").lower()
    if provider in ("hive", "jdbc", ""):
        provider = "parquet"
    return {"format": provider, "partition_by": list(desc.get("partition_columns") or []),
            "comment": desc.get("comment"), "properties": props}


def clone_table(spark: SparkSession, source_ident: str, target: TableName) -> int:
    """Create or replace ``target`` as an independent copy of a table.

    Rows, schema, format, partitioning, table comment and user properties
    are kept; the clone gets its own storage location (never the source's),
    so dropping the source leaves the clone intact. Returns the row count.
    """
    meta = table_metadata(spark, source_ident)
    return overwrite_table(spark.read.table(source_ident), target, fmt=meta["format"],
                           partition_by=meta["partition_by"] or None, comment=meta["comment"],
                           properties=meta["properties"] or None)

