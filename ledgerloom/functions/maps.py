"""Maps as sorted entry arrays, so that they can be grouped, compared and hashed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _has_map(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return any(_has_map(f.dataType) for f in kind)
    return isinstance(kind, T.MapType) or isinstance(kind, T.ArrayType) and _has_map(kind.elementType)


def without_maps(value: Column, kind: T.DataType) -> Column:
    """``value`` of type ``kind`` with every map in it, at any depth, replaced
    by its entries in key order. Nulls stay null."""
    if not _has_map(kind):
        return value
    if isinstance(kind, T.MapType):
        entry = T.StructType([T.StructField("key", kind.keyType), T.StructField("value", kind.valueType)])
        return F.array_sort(F.transform(F.map_entries(value), lambda e: without_maps(e, entry)))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda e: without_maps(e, kind.elementType))
    fields = [without_maps(value[f.name], f.dataType).alias(f.name) for f in kind]
    return F.when(value.isNotNull(), F.struct(*fields))


def hashed(df: DataFrame, column: str) -> Column:
    """A 64-bit hash of a column of ``df`` of any type."""
    return F.xxhash64(without_maps(F.col(column), df.schema[column].dataType))
