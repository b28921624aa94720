"""Exact decimal money expressions.

Spark's decimal `round` rounds halves away from zero, which is what the billing rules ask for,
and decimal arithmetic never passes through binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.schemas import SUM_MONEY


def dec(value: str | int, precision: int = 10, scale: int = 2) -> Column:
    """A decimal literal of the given type."""
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def sum0(c: Column) -> Column:
    """Sum of a money column as decimal(20,2); 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), dec("0", 20, 2)).cast(SUM_MONEY)


def tax_amount(price: Column, tax: Column) -> Column:
    """price * tax / 100, exact and unrounded, with a NULL tax counted as 0."""
    return (price * F.coalesce(tax, dec("0", 5, 2)) / F.lit(100)).cast("decimal(18,6)")


def computed_total(price: Column, tax: Column, discount: Column) -> Column:
    """price + price * tax / 100 - discount, rounded to cents with halves away from zero.
    The discount is an amount taken off after tax; NULL tax or discount count as 0."""
    raw = price + price * F.coalesce(tax, dec("0", 5, 2)) / F.lit(100) - F.coalesce(discount, dec("0", 5, 2))
    return F.round(raw, 2).cast("decimal(12,2)")


def money_text(c: Column) -> Column:
    """'$' followed by the amount rounded to cents, with thousands separators: '$1,234.50'.
    Rounding comes first so that a half cent is not rounded to even by the formatter."""
    return F.concat(F.lit("$"), F.format_number(F.round(c.cast("decimal(38,18)"), 2), 2))


# A plain decimal as typed into a form: optional '-', digits, optional point, at most 2 decimals.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{0,2})?\z"


def parse_plain_decimal(c: Column, precision: int, scale: int, low: str | None = None, high: str | None = None) -> Column:
    """The text as decimal(precision, scale) when it is a plain decimal that fits the type
    (and lies within [low, high] when given); NULL otherwise. Never raises under ANSI mode."""
    shaped = c.rlike(PLAIN_DECIMAL)
    value = c.try_cast(f"decimal({precision},{scale})")
    ok = F.coalesce(shaped, F.lit(False)) & value.isNotNull()
    if low is not None:
        ok = ok & (value >= F.lit(low).cast(f"decimal({precision},{scale})"))
    if high is not None:
        ok = ok & (value <= F.lit(high).cast(f"decimal({precision},{scale})"))
    return F.when(ok, value)
