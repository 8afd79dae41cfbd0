"""Intermediate tables in the cluster's shared folder, and safe column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import new_state_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table below the shared folder and
    read it back: later steps neither repeat the work nor depend on the
    executors that did it, and Spark knows the table's size."""
    path = new_state_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
