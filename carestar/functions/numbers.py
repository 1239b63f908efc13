"""Numeric readers and money rounding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from carestar.functions.dates import strip_outer_whitespace
from carestar.functions.text import col_of

# Optional sign, digits with an optional fraction (or a bare fraction), and
# an optional exponent.
DECIMAL_NUMERAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"

MONEY = "decimal(18,2)"


def decimal_numeral(c: Column | str) -> Column:
    """The double a decimal numeral spells; separators, currency signs and
    any other text give NULL."""
    text = strip_outer_whitespace(c)
    return F.when(text.rlike(DECIMAL_NUMERAL_PATTERN),
                  text.try_cast("double")).cast("double")


def cents(c: Column | str) -> Column:
    """An amount rounded half-up to cents, as decimal(18,2)."""
    return col_of(c).try_cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of the non-NULL amounts, each rounded to cents, as decimal(18,2);
    NULL when there is none."""
    return F.sum(cents(c)).cast(MONEY)
