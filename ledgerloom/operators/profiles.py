"""Profiles of whole tables, and value ranges by which to read them in parallel.

A profile turns each row into one small row per column, so that a single scan
and a grouped count give exact distinct counts of all columns at once. Values
that repeat are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.maps import without_maps

WHOLE = T.DecimalType(38, 18)
PROFILE = "column_name string, row_count long, nulls long, distinct_values long, min_value string, max_value string"
PLAN = "part int, split_column string, lower_bound string, upper_bound string, row_count long"
SPLIT_TYPES = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)


def leaf_columns(schema: T.StructType, parent: Column | None = None, prefix: str = "") -> Iterator[tuple[str, Column, T.DataType]]:
    """Columns and, in place of structs, their fields under dotted names."""
    for f in schema:
        value = F.col(f"`{f.name}`") if parent is None else parent[f.name]
        if isinstance(f.dataType, T.StructType):
            yield from leaf_columns(f.dataType, value, f"{prefix}{f.name}.")
        else:
            yield prefix + f.name, value, f.dataType


def _ordered(value: Column, kind: T.DataType) -> Column:
    """A value as text, after the numbers by which it sorts. Text, dates and
    times sort as text; lists, maps and booleans have no order."""
    exact = isinstance(kind, T.IntegralType) or isinstance(kind, T.DecimalType) and kind.scale <= 18 and kind.precision - kind.scale <= 20
    number = isinstance(kind, T.NumericType)
    listed = isinstance(kind, (T.ArrayType, T.MapType))
    text = F.to_json(without_maps(value, kind)) if listed else F.hex(value) if isinstance(kind, T.BinaryType) else value.cast("string")
    return F.struct((value if exact else F.lit(None)).cast(WHOLE).alias("whole"),
                    (value if number and not exact else F.lit(None)).cast("double").alias("real"), text.alias("text"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, struct fields under dotted names in place of
    their struct: ``row_count``, ``nulls``, exact ``distinct_values`` (nulls
    apart) and the least and greatest value as text, null for lists, maps and
    booleans. Columns of an empty table have counts of 0."""
    leaves = list(leaf_columns(df.schema))
    unordered = [i for i, (_, _, kind) in enumerate(leaves) if isinstance(kind, (T.ArrayType, T.MapType, T.BooleanType))]
    values = F.array(*[F.struct(F.lit(i).alias("number"), _ordered(value, kind).alias("value")) for i, (_, value, kind) in enumerate(leaves)])
    counts = df.select(F.explode(values).alias("entry")).groupBy("entry.number", "entry.value").agg(F.count("*").alias("n"))
    present = F.col("value.text").isNotNull()
    found = counts.groupBy("number").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~present, F.col("n"))).alias("nulls"), F.count(F.when(present, 1)).alias("distinct_values"),
        F.min(F.when(present, F.col("value"))).alias("least"), F.max(F.when(present, F.col("value"))).alias("greatest"))
    names = df.sparkSession.createDataFrame([(i, name, i not in unordered) for i, (name, _, _) in enumerate(leaves)],
                                            "number int, column_name string, ordered boolean")
    zero = F.lit(0).cast("long")
    return names.join(found, "number", "left").select(
        "column_name", *[F.coalesce(c, zero).alias(c) for c in ("row_count", "nulls", "distinct_values")],
        F.when(F.col("ordered"), F.col("least.text")).alias("min_value"), F.when(F.col("ordered"), F.col("greatest.text")).alias("max_value"))


def parallel_read_plan(df: DataFrame, parts: int = 4) -> DataFrame:
    """Ranges of one column that share out the rows of ``df`` among ``parts`` tasks.

    ``split_column`` is the top-level column of a number, date or timestamp type
    with most distinct values, of equal ones the first by name. A part has the
    rows with ``lower_bound <= split_column < upper_bound``, a null bound being no
    limit, and part 1 also those with a null. Bounds are values near the
    quantiles, so a part exceeds an equal share by one heavy value and 1% of
    the rows at most. Where heavy values take several shares there are fewer
    parts. A table without a suitable column is one part.
    """
    spark = df.sparkSession
    usable = [f.name for f in df.schema if isinstance(f.dataType, SPLIT_TYPES)]
    best = profile_columns(df.select(*[f"`{name}`" for name in usable])).where("distinct_values > 0").orderBy(
        F.desc("distinct_values"), "column_name").first() if usable else None
    if best is None:
        return spark.createDataFrame([(1, None, None, None, df.count())], PLAN)
    name = best["column_name"]
    split = F.col(f"`{name}`")
    kind = df.schema[name].dataType
    # Accuracy 10000: ranks are right to 0.01% of the rows.
    found = df.agg(F.percentile_approx(split, [i / parts for i in range(1, parts)], 10_000).alias("at"), F.min(split).alias("least")).select(
        F.transform(F.array_sort(F.array_distinct(F.filter("at", lambda v: v > F.col("least")))), lambda v: v.cast("string")).alias("at")).first() if parts > 1 else None
    bounds = found["at"] if found else []
    part = sum((F.when(split >= F.lit(b).cast(kind), 1).otherwise(0) for b in bounds), F.lit(1)).cast("int")
    counts = {r["part"]: r["n"] for r in df.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    edges = [None, *bounds, None]
    return spark.createDataFrame([(i + 1, name, edges[i], edges[i + 1], counts.get(i + 1, 0)) for i in range(len(edges) - 1)], PLAN)


def range_predicates(plan: DataFrame) -> dict[str, list[str]]:
    """The ranges of read plans as SQL conditions per ``table_name``, for the
    ``predicates`` read option of catalog copies."""
    out: dict[str, list[str]] = {}
    for r in plan.orderBy("table_name", "part").collect():
        column = None if r["split_column"] is None else "`" + r["split_column"].replace("`", "``") + "`"
        limits = [f"{column} >= '{r['lower_bound']}'"] if r["lower_bound"] is not None else []
        limits += [f"{column} < '{r['upper_bound']}'"] if r["upper_bound"] is not None else []
        condition = " AND ".join(limits) or "true"
        if r["part"] == 1 and limits:
            condition = f"({condition}) OR {column} IS NULL"
        out.setdefault(r["table_name"], []).append(condition)
    return out
