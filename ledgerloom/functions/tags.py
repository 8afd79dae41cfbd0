"""Parsing ``key=value`` tags held in an array column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import folded


def clean(text: Column) -> Column:
    """Trimmed of surrounding white space and lower-cased."""
    return folded(text)


def team_values(tags: Column, key: str = "team") -> Column:
    """Distinct cleaned values of the tags whose cleaned key is ``key``.

    A tag is split at its first ``=``; tags without one carry no value.
    Runs as JVM higher-order functions on the array, row by row.
    """
    with_value = F.filter(tags, lambda t: t.isNotNull() & (F.instr(t, "=") > 0))
    matching = F.filter(with_value, lambda t: clean(F.substring_index(t, "=", 1)) == key)
    values = F.transform(matching, lambda t: clean(F.substr(t, F.instr(t, "=") + 1)))
    return F.array_distinct(values)
