"""Tables whose every replacement is one atomic step and can be undone.

The table that readers name is a view. Each version of its rows lies in a
snapshot table of its own that is never changed, and the view's properties list
all versions. A copy first writes its snapshot, then replaces the view in a
single catalog statement, so a reader sees one whole version at any time, old or
new, also if the columns changed. A copy that stops before that statement adds
no version. Going back to a version only points the view at its snapshot again.

One writer per table is assumed. Snapshots stay until an administrator drops
them; their names are ``<table>__version_<token>``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .catalog import table_exists
from .sinks import TableName, overwrite_table

PROPERTY = "version."


@dataclass(frozen=True)
class Version:
    """One state of a table: its number from 1, what made it (``copy`` or
    ``rollback``) and the snapshot that holds its rows."""

    number: int
    operation: str
    snapshot: TableName

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.table(self.snapshot.ident)


def versions(spark: SparkSession, target: TableName) -> list[Version]:
    """All versions of ``target``, oldest first; none if it does not exist."""
    if not table_exists(spark, target.ident):
        return []
    found = []
    for key, value in spark.sql(f"SHOW TBLPROPERTIES {target.ident}").collect():
        if key.startswith(PROPERTY):
            operation, snapshot = value.split(" ", 1)
            found.append(Version(int(key[len(PROPERTY):]), operation, target.sibling(snapshot)))
    if not found:
        raise ValueError(f"{target.ident} is not kept in versions")
    return sorted(found, key=lambda v: v.number)


def replace_version(df: DataFrame, target: TableName, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> int:
    """Make ``df``'s rows and columns the next version of ``target``, and create
    it if it does not exist. Returns the number of rows. If anything fails,
    ``target`` and its versions stay as they were."""
    spark = df.sparkSession
    history = versions(spark, target)
    snapshot = target.sibling(f"{target.table}__version_{uuid.uuid4().hex[:12]}".lower())
    rows = overwrite_table(df, snapshot, fmt=fmt, partition_by=partition_by)
    try:
        _publish(spark, target, history, Version(len(history) + 1, "copy", snapshot))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {snapshot.ident}")
        raise
    return rows


def rollback(spark: SparkSession, target: TableName, number: int) -> Version:
    """Give ``target`` the rows and columns of version ``number`` again, as a new
    version. No data is written, and all versions stay readable."""
    history = versions(spark, target)
    chosen = next((v for v in history if v.number == number), None)
    if chosen is None:
        raise ValueError(f"{target.ident} has no version {number}")
    version = Version(len(history) + 1, "rollback", chosen.snapshot)
    _publish(spark, target, history, version)
    return version


def _publish(spark: SparkSession, target: TableName, history: list[Version], latest: Version) -> None:
    listed = ", ".join(f"'{PROPERTY}{v.number}' = '{v.operation} {v.snapshot.table}'" for v in [*history, latest])
    spark.sql(f"CREATE OR REPLACE VIEW {target.ident} TBLPROPERTIES ({listed}) AS SELECT * FROM {latest.snapshot.ident}")
