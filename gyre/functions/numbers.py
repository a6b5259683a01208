"""Lenient money parsing: amounts arrive as decimal text and may be empty or junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,6)"


def optional_decimal(col: Column) -> Column:
    """Decimal value of the text, null when null, empty or not a number."""
    return col.try_cast(MONEY)


def lenient_decimal(col: Column) -> Column:
    """Decimal value of the text, 0 when null, empty or not a number."""
    return F.coalesce(optional_decimal(col), F.lit(0).cast(MONEY))


def cents_to_money(col: Column) -> Column:
    """Integer cents to a decimal amount."""
    return (F.coalesce(col, F.lit(0)).cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
