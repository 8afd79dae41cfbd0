"""A reproducible global shuffle into shards of equal row counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.maps import hashed

from .hashing import U64, mix
from .numbering import with_start
from .storage import fresh_name

ROUNDS = 6


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where each index of ``range(size)`` goes in a pseudorandom order.

    A Feistel network permutes the smallest power of four that holds
    ``size``; an index that lands outside walks on along its cycle until it
    is inside, so the result is a permutation of ``range(size)`` itself.
    """
    half = U64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = (U64(1) << half) - U64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=U64) + mix(np.array([seed], np.int64).view(U64)))
    out = index.astype(U64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in keys:
            left, right = right, left ^ (mix(right + key) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= U64(size)]
    return out.astype(np.int64)


def shuffled_shards(rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """All ``rows`` with the columns ``shard`` (int) and ``slot`` (long) added.

    Rows get global numbers by ``key`` and by a hash of all their columns. The
    permuted number ``p`` gives shard ``p % shards`` and slot ``p // shards``:
    shard sizes differ by one row at most, slots have no gaps, and the place of
    any row number can be computed alone. Reruns agree; only rows that are equal
    throughout can swap places. Nulls are ordinary values, and an empty table
    stays empty. Columns already named ``shard`` or ``slot`` are kept; the new
    ones then end in an underscore.
    """
    total = rows.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    packed = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.lit(1).alias("one"))
    numbered = with_start(packed.withColumn("tie", hashed(packed, "row")), "one", ["key", "tie"])
    placed = numbered.select("row", place("start").alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias(fresh_name(rows, "shard")),
                         F.floor(F.col("place") / shards).cast("long").alias(fresh_name(rows, "slot")))
