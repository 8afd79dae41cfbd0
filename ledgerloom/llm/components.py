"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node.

    ``edges`` has the bigint columns ``a`` and ``b``; the result has one row
    per node, (``node``, ``component``). Nulls and loops are ignored, and an
    empty table gives an empty result.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours to that. Trees flatten to stars in a number of
    rounds that grows with the logarithm of the longest path. A node with
    very many edges is only ever reduced by a minimum (combined before the
    shuffle) and joined back, which adaptive execution can split.
    """
    edges = staged(_larger_first(edges, "a", "b"), "edges")
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = staged(_link_smaller(_link_larger(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _larger_first(edges: DataFrame, x: str, y: str) -> DataFrame:
    return edges.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("b"), F.least("a", "near").alias("least"))
    return _larger_first(edges.join(least, "b"), "a", "least")


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
    return _larger_first(moved, "b", "least")
