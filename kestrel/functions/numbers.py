"""Exact arithmetic helpers.

Business rounding is done on integers or decimals, never on doubles: in
doubles ``0.55 * 100 % 5`` is not 0, which would push a discount up a step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,6)"


def to_amount(col: Column) -> Column:
    """Text amount to decimal(18,6); null unless it is an unsigned decimal."""
    from kestrel.functions.rules import AMOUNT_PATTERN
    return F.when(col.rlike(AMOUNT_PATTERN), col.try_cast(AMOUNT_TYPE))


def round_div_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are integer columns (den > 0); the result is exact
    because the rounding happens on integers.
    """
    scale = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    q = F.floor((F.abs(n) * (2 * scale) + d) / (d * 2))
    return (F.signum(n) * q / scale).cast("double")


def pct_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, rounded half up; null when whole is 0."""
    return F.when(whole.cast("long") > 0, round_div_half_up(part.cast("long") * 100, whole, places))


def depth_nearest_5(min_discount: Column) -> Column:
    """A discount fraction as a whole percent rounded half up to a multiple of 5."""
    return (F.round(min_discount.cast(AMOUNT_TYPE) * 20, 0) * 5).cast("int")


def depth_up_5(min_discount: Column) -> Column:
    """A discount fraction as a whole percent rounded up to a multiple of 5."""
    return (F.ceil(min_discount.cast(AMOUNT_TYPE) * 20) * 5).cast("int")


def money_half_up(col: Column, places: int = 2) -> Column:
    """Round a decimal amount half up, keeping it decimal."""
    return F.round(col, places)
