"""A history of what each copy of a table found, row by row.

Every run adds one partition with the rows that are new, changed or gone since
the run before it. From these, the table can be read as it was at any run. A
repeated run replaces its own partition by the same rows, and a stopped one is
simply run again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.schedule import as_timestamp
from .jobs import _exists


def record_run(spark: SparkSession, source: DataFrame, keys: list[str], folder: str, run_at: dt.datetime) -> None:
    """Add what changed in ``source`` since the run before ``run_at``.

    ``keys`` identify a row; null is a value like others. Runs must be recorded
    in the order of their times, with the same columns. Recording a run again
    is allowed as long as no later one has been recorded.
    """
    path = os.path.join(folder, "changes")
    earlier = _changes(spark, folder).where(F.col("run_at") < as_timestamp(run_at)) if _exists(spark, path) else None
    changes = changed_rows(source, earlier, keys)
    # A row without a state marks the run, so that a repeated run replaces its partition even if nothing changed.
    mark = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in changes.schema])
    changes.unionByName(mark).withColumn("run_at", as_timestamp(run_at)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("run_at").parquet(path)


def changed_rows(source: DataFrame, earlier: DataFrame | None, keys: list[str]) -> DataFrame:
    """The rows of ``source`` that are new or differ from their latest state in
    the changes of ``earlier`` runs, and those that are gone. Source rows and
    changes meet in one grouping, so that both are shuffled once."""
    states = source.select(*keys, F.struct(*[c for c in source.columns if c not in keys]).alias("row"),
                           F.lit(False).alias("gone"), F.lit(None).cast("timestamp").alias("run_at"))
    if earlier is not None:
        states = states.unionByName(earlier)
    # Rows of the source have no run.
    new = F.max(F.when(F.col("run_at").isNull(), F.struct("row")))
    latest = states.groupBy(*keys).agg(new.alias("new"), F.max_by(F.struct("row", "gone"), "run_at").alias("last"))
    compared = latest.withColumn("old", F.when(~F.col("last.gone"), F.struct("last.row")))
    return compared.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *keys, F.coalesce("new.row", "old.row").alias("row"), F.col("new").isNull().alias("gone"))


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "changes")).where("gone is not null")


def read_history(spark: SparkSession, keys: list[str], folder: str) -> DataFrame:
    """Each state of each row with the runs between which it held: ``valid_from``
    is the first run that found it, ``valid_to`` the first that did not, null if
    it still holds."""
    by_run = Window.partitionBy(*keys).orderBy("run_at")
    return _changes(spark, folder).withColumn("valid_to", F.lead("run_at").over(by_run)).where("not gone").select(
        *keys, "row.*", F.col("run_at").alias("valid_from"), "valid_to")


def state_at(history: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The table as the run at ``run_at`` found it."""
    at = as_timestamp(run_at)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
