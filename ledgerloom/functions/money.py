"""Money arithmetic on decimals.

Quantities and prices are ``decimal(18,6)``. Their product is exact at scale
12 and every sum stays exact; rounding happens once, at the end, half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COST = T.DecimalType(38, 12)      # quantity x price, unrounded
TOTAL_QUANTITY = T.DecimalType(28, 6)
REPORTED = T.DecimalType(38, 2)   # rounded report figures


def cost_of(quantity: Column | str, price: Column | str) -> Column:
    """Unrounded cost of one row: quantity times unit price, exact."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q * p).cast(COST)


def round_money(value: Column | str) -> Column:
    """Round half up to two places, as reported money and quantities are."""
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v, 2).cast(REPORTED)
