"""Finding keys and the columns that refer to them, from the values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .profiles import leaf_columns


def find_table_references(tables: dict[str, DataFrame], share: float = 0.95) -> DataFrame:
    """Columns that refer to a key of another table.

    Text and whole-number columns take part, struct fields under dotted names. A
    key has values, no null and no value twice. A column refers to the key
    that holds the values of at least ``share`` of its non-null rows, of several
    to the one with fewest values, ties all. Returns ``table_name``,
    ``column_name``, ``key_table``, ``key_column``, ``key_values``,
    ``used_values`` and ``orphan_rows`` (non-null rows without a match).

    All tables are scanned once. Values meet in one join on the value itself,
    where each column has a value once, however many rows hold it.
    """
    counts = materialize(reduce(DataFrame.unionAll, [_value_counts(name, df) for name, df in tables.items()]))
    column = ["table_name", "column_name"]
    present = F.col("value").isNotNull()
    totals = counts.groupBy(*column).agg(
        F.sum(F.when(present, F.col("n"))).alias("rows"), F.count("value").alias("key_values"),
        (F.max("n") == 1).alias("_once"), F.max(~present).alias("_null"))
    keys = totals.where("_once and not _null").select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "key_values")
    named = counts.select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "text", "value")
    owned = named.join(F.broadcast(keys), ["key_table", "key_column"])
    found = counts.join(owned, ["text", "value"]).where("table_name <> key_table").groupBy(*column, "key_table", "key_column", "key_values").agg(
        F.count("*").alias("used_values"), F.sum("n").alias("_matched"))
    fitting = found.join(totals.select(*column, "rows"), column).where(F.col("_matched") >= share * F.col("rows"))
    fewest = F.min("key_values").over(Window.partitionBy(*column))
    return fitting.withColumn("_fewest", fewest).where("key_values = _fewest").select(
        *column, "key_table", "key_column", "key_values", "used_values", (F.col("rows") - F.col("_matched")).alias("orphan_rows"))


def _value_counts(name: str, df: DataFrame) -> DataFrame:
    """How often each column has each value, whole numbers of any width alike."""
    leaves = [(path, value, isinstance(kind, T.StringType)) for path, value, kind in leaf_columns(df.schema)
              if isinstance(kind, (T.StringType, T.IntegralType))]
    entries = F.array(*[F.struct(F.lit(path).alias("column_name"), F.lit(text).alias("text"), value.cast("string").alias("value"))
                        for path, value, text in leaves]) if leaves else F.array().cast("array<struct<column_name:string,text:boolean,value:string>>")
    return df.select(F.explode(entries).alias("e")).groupBy("e.column_name", "e.text", "e.value").agg(F.count("*").alias("n")).select(
        F.lit(name).alias("table_name"), "column_name", "text", "value", "n")
