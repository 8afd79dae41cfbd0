"""Exact nearest neighbours by inner product: a Voronoi join on blocks.

Vectors and queries are grouped by their nearest pivot. From each group's
size, radius and greatest length follow a lower and an upper bound of every
product between a query group and a data group. Data go only to those query
groups whose best products they can still reach; there blocks of data meet
blocks of queries as matrix products. Large groups are cut into parts, and every
pair of a data part and a query part is work of its own, so that one dense
region of the vectors is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged

PIVOTS = 32
QUERY_BLOCK, DATA_BLOCK = 2048, 8192
# Rows of a cell that are joined under one key, and query blocks whose best rows a task holds at a time.
PART_ROWS = 1 << 17
HELD_BLOCKS = 256


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """For each query the ``k`` other vectors of greatest inner product.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); other
    columns are ignored. Components become ``floor(scale * x)``, so products
    are exact integers. Ties go to the smaller ``vec_id``. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; with fewer than
    ``k`` others, all of them.

    Vectors that are null or hold a null or non-finite component, and rows
    without ``vec_id``, take no part. A shorter vector counts as padded with
    zeros. Rows that repeat a ``vec_id`` are candidates of their own, but never
    for that id; queries that repeat an id count once if their vectors are equal,
    else each gets its own ranks. The product of two vectors must stay below 2**53.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("query"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    pivots = _matrix([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()])
    cells = staged(rows.mapInArrow(_nearest(pivots), "vec_id long, query boolean, vector array<double>, cell int, "
                                                     "radius double, norm double"), "vector-cells")
    by_id = cells.groupBy("cell", "vec_id").agg(F.count("*").alias("n"), F.max("radius").alias("radius"), F.max("norm").alias("norm"),
                                                F.max(F.when(F.col("query"), F.col("radius"))).alias("query_radius"))
    summary = by_id.groupBy("cell").agg(F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("others"),
                                        *[F.max(c).alias(c) for c in ("radius", "norm", "query_radius")]).toPandas()
    largest = max(summary["n"], default=0)
    needed = vectors.sparkSession.createDataFrame(_needed(summary, pivots, k), "cell int, reach int")
    parts = int(largest) // PART_ROWS + 1
    part, every_part = F.col("block") % parts, F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    data = _blocks(cells, DATA_BLOCK, largest).join(F.broadcast(needed), "cell").select(
        "reach", part.alias("data_part"), every_part.alias("query_part"), "ids", "vectors")
    queries = _blocks(cells.where("query").dropDuplicates(["vec_id", "vector"]), QUERY_BLOCK, largest).select(
        F.col("cell").alias("reach"), part.alias("query_part"), every_part.alias("data_part"), F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), "marks", F.col("vectors").alias("query_vectors"))
    found = data.join(queries, ["reach", "data_part", "query_part"]).mapInArrow(_best(k), "query_id long, mark long, vec_id long, score long")
    order = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: list, width: int = 0) -> np.ndarray:
    lengths = [len(v) for v in vectors]
    out = np.zeros((len(vectors), max([width, *lengths])))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _nearest(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix([v.values.to_numpy() for v in batch.column("vector")])
            squares = (vectors ** 2).sum(1)
            far = squares[:, None] - 2 * _products(vectors, pivots) + (pivots ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(far.argmin(1), pa.int32()), pa.array(np.sqrt(np.maximum(far.min(1), 0))),
                pa.array(np.sqrt(squares))], [*batch.schema.names, "cell", "radius", "norm"])

    return assign


def _needed(summary, pivots: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Pairs (data cell, query cell) that can hold one of a query's best ``k``.

    With q = p + d and x = r + e for pivots p and r, the product q.x differs
    from p.r by p.e + d.x, so by |p| * radius + query radius * norm at most.
    A query cannot use the rows that have its own id, so of each cell only as
    many count as remain without its most frequent id.
    """
    own = pivots[summary["cell"]]
    near = _products(own, own)
    slack = (np.sqrt((own ** 2).sum(1))[:, None] * summary["radius"].to_numpy()
             + summary["query_radius"].to_numpy()[:, None] * summary["norm"].to_numpy()) * (1 + 1e-9) + 1e-6
    pairs = []
    for i in np.flatnonzero(summary["query_radius"].notna()):
        low, high = near[i] - slack[i], near[i] + slack[i]
        order = np.argsort(-low)
        enough = np.searchsorted(np.cumsum(summary["others"].to_numpy()[order]), k)
        least = low[order[enough]] if enough < len(order) else -np.inf
        pairs += [(int(summary["cell"][j]), int(summary["cell"][i])) for j in np.flatnonzero(high >= least)]
    return pairs


def _blocks(cells: DataFrame, size: int, largest: int) -> DataFrame:
    """Rows of each cell packed into blocks of about ``size``."""
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(int(largest) // size + 1)).cast("int").alias("block")
    return cells.groupBy("cell", block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")).select(
        "cell", "block", F.transform("rows", lambda r: F.xxhash64(r["vector"])).alias("marks"), F.col("rows.vec_id").alias("ids"), F.col("rows.vector").alias("vectors"))


def _best(k: int):
    """Keep the best ``k`` of every query over the data blocks of a task. With
    very many queries in a task, a query's best rows may come in several lists."""
    def listed(kept: dict[tuple, tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        for query_ids, marks, ids, scores in kept.values():
            real = np.isfinite(scores)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, real.sum(1))), pa.array(np.repeat(marks, real.sum(1))), pa.array(ids[real]),
                                              pa.array(scores[real].astype(np.int64))], ["query_id", "mark", "vec_id", "score"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for row in range(len(batch)):
                key = batch.column("reach")[row].as_py(), batch.column("query_block")[row].as_py()
                ids, vectors = batch.column("ids")[row].values.to_numpy(), _unpacked(batch.column("vectors")[row])
                query_ids, queries = batch.column("query_ids")[row].values.to_numpy(), _unpacked(batch.column("query_vectors")[row])
                scores = _products(queries, vectors)
                scores[query_ids[:, None] == ids] = -np.inf
                ids = np.broadcast_to(ids, scores.shape)
                if key not in kept and len(kept) >= HELD_BLOCKS:
                    yield from listed(kept)
                    kept.clear()
                if key in kept:
                    ids, scores = np.hstack([kept[key][2], ids]), np.hstack([kept[key][3], scores])
                order = _order(scores, ids, k)
                kept[key] = query_ids, batch.column("marks")[row].values.to_numpy(), np.take_along_axis(
                    ids, order, 1), np.take_along_axis(scores, order, 1)
        yield from listed(kept)

    return best


def _order(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the best ``k`` per row, ties to the smaller id."""
    if scores.shape[1] <= k:
        return np.lexsort((ids, -scores))
    least = np.partition(scores, -k, axis=1)[:, -k]
    out = np.empty((len(scores), k), np.int64)
    for i, bound in enumerate(least):
        own = np.flatnonzero(scores[i] >= bound)
        out[i] = own[np.lexsort((ids[i, own], -scores[i, own]))[:k]]
    return out


def _unpacked(vectors: pa.ListScalar) -> np.ndarray:
    lists = vectors.values
    lengths = np.diff(lists.offsets.to_numpy())
    if len(set(lengths)) == 1:
        return lists.flatten().to_numpy().reshape(len(lists), lengths[0])
    return _matrix([v.values.to_numpy() for v in lists])
