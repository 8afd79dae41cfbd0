"""Text normalisation shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of names, tags and identities: space,
# tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(text: Column) -> Column:
    """``text`` without white space at either end (null stays null)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: Column) -> Column:
    """Trimmed and lower-cased, for case- and spacing-insensitive matching."""
    return F.lower(strip_space(text))
