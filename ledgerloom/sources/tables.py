"""Reading the billing and replication tables.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Reads are lazy: Catalyst later prunes columns and pushes filters into each
scan, so opening a table costs nothing until a job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS

BILLING_TABLES = ("usage_records", "list_prices", "workspaces")
REPLICATION_TABLES = ("catalog_tables", "table_columns", "copy_manifest", "copy_events")
ALL_TABLES = BILLING_TABLES + REPLICATION_TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema, so a file that drifts
    from it fails at the scan rather than deep inside a job.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class TableFolder:
    """Lazily opened tables of one folder, cached per name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_parquet_table(self.spark, self.folder, name)
        return self._frames[name]

    @property
    def usage(self) -> DataFrame:
        return self["usage_records"]

    @property
    def prices(self) -> DataFrame:
        return self["list_prices"]

    @property
    def workspaces(self) -> DataFrame:
        return self["workspaces"]

    def register_views(self, names=ALL_TABLES) -> None:
        """Expose the tables as temporary views under their own names."""
        for name in names:
            self[name].createOrReplaceTempView(name)
