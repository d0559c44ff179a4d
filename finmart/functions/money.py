"""Exact decimal money arithmetic.

Amounts are ``decimal(18,2)`` and rates ``decimal(10,4)``; their product is
exact (``decimal(29,6)``) and is rounded once per row to cents, halves away
from zero.  A result that no longer fits ``decimal(18,2)`` raises instead of
turning into NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"
RATE = "decimal(10,4)"
TOTAL = "decimal(28,2)"
DIFFERENCE = "decimal(29,2)"

_LIMIT = 10 ** 16  # smallest magnitude that decimal(18,2) cannot hold


def to_cents(value: Column, what: str = "amount") -> Column:
    """Round to cents (half away from zero); raise on decimal(18,2) overflow."""
    rounded = F.round(value, 2)
    return (
        F.when(F.abs(rounded) >= F.lit(_LIMIT),
               F.raise_error(F.concat(F.lit(f"decimal overflow converting {what}: "),
                                      rounded.cast("string"))).cast(CENTS))
        .otherwise(rounded.cast(CENTS))
    )


def usd(amount: Column, rate: Column, what: str = "amount") -> Column:
    """``amount x rate`` rounded per row to cents; NULL stays NULL."""
    return to_cents(amount.cast(CENTS) * rate.cast(RATE), what)


def total(c: Column) -> Column:
    """Sum of cents as decimal(28,2); 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0).cast(TOTAL)).cast(TOTAL)


def ratio(numerator: Column, denominator: Column, scale: Column | float = 1.0) -> Column:
    """``numerator / denominator x scale`` as a double rounded to two places.

    NULL when the denominator is zero or NULL.
    """
    den = denominator.cast("double")
    value = numerator.cast("double") / F.when(den != 0, den) * (
        scale if isinstance(scale, Column) else F.lit(scale)
    )
    return F.round(value, 2)
