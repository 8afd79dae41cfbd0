"""Copies of production tables for a sandbox: without people's names, or only
a part that is complete in itself."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.maps import hashed
from ..functions.windows import grouped_row_number
from ..functions.pseudonyms import pseudonym
from ..sources.sinks import TableName, overwrite_table


def pseudonymised(df: DataFrame, identity: str, secret: str) -> DataFrame:
    """``df`` with the column ``identity`` replaced by pseudonyms. ``identity``
    is a text column or a field of a struct (``struct.field``)."""
    column, _, field = identity.partition(".")
    value = pseudonym(F.col(identity), secret)
    return df.withColumn(column, F.when(F.col(column).isNotNull(), F.col(column).withField(field, value)) if field else value)


def copy_pseudonymised(tables: dict[TableName, tuple[DataFrame, str]], secret: str) -> dict[str, int]:
    """Create or replace each target with all rows and columns of its table and
    with pseudonyms in the named identity column. The same ``secret`` gives the
    same pseudonyms in all tables and runs, so that people can still be
    counted and joined. Returns the rows written per table name."""
    return {target.table: overwrite_table(pseudonymised(df, identity, secret), target) for target, (df, identity) in tables.items()}


def draw_rows(df: DataFrame, one_in: int, seed: int) -> DataFrame:
    """One row in ``one_in``, rounded up, at random. The same rows and ``seed``
    give the same draw in whatever order the rows come."""
    packed = df.select(F.struct("*").alias("row"), F.lit(0).alias("all"))
    dealt = packed.withColumn("content", hashed(packed, "row")).withColumn("place", F.xxhash64("content", F.lit(seed)))
    # The rows of one place are copies of each other.
    numbered = grouped_row_number(dealt, "all", ["place", "content"], "number")
    return numbered.where(F.col("number") <= math.ceil(df.count() / one_in)).select("row.*")


def referring(rows: DataFrame, column: str, *referred: tuple[DataFrame, str]) -> DataFrame:
    """The ``rows`` whose ``column`` has a value of any of the given columns."""
    values = None
    for df, other in referred:
        own = df.select(F.col(other).alias("_value"))
        values = own if values is None else values.unionAll(own)
    return rows.join(values.distinct(), F.col(column) == F.col("_value"), "left_semi")


def copy_subset(read: Callable[[str], DataFrame], target: Callable[[str], TableName], one_in: int = 100, seed: int = 0) -> None:
    """Copy some customers, all orders and line items that belong to them, and the
    parts, suppliers, nations and regions that these name. Rows stay whole.

    ``read`` gives a source table and ``target`` the address of its copy, by name.
    Each table is selected by the ones already copied, so none is selected twice.
    """
    def copied(name: str, rows: DataFrame) -> DataFrame:
        overwrite_table(rows, target(name))
        return rows.sparkSession.read.table(target(name).ident)

    customers = copied("customer", draw_rows(read("customer"), one_in, seed))
    orders = copied("orders", referring(read("orders"), "o_custkey", (customers, "c_custkey")))
    items = copied("lineitem", referring(read("lineitem"), "l_orderkey", (orders, "o_orderkey")))
    copied("part", referring(read("part"), "p_partkey", (items, "l_partkey")))
    suppliers = copied("supplier", referring(read("supplier"), "s_suppkey", (items, "l_suppkey")))
    nations = copied("nation", referring(read("nation"), "n_nationkey", (customers, "c_nationkey"), (suppliers, "s_nationkey")))
    copied("region", referring(read("region"), "r_regionkey", (nations, "n_regionkey")))
