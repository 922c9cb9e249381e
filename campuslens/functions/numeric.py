"""Numeric helpers: half-even rounding, safe ratios, score parsing, FTE."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_, strip_text


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round the scaled double half to even: 0.125 -> 0.12, 1.015 -> 1.01."""
    scale = float(10 ** digits)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, null when either side is null or b is zero."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def percent(n: str | Column, total: str | Column, digits: int = 2) -> Column:
    return round_half_even(safe_ratio(col_(n) * F.lit(100.0), total), digits)


def whole_number(c: str | Column) -> Column:
    """The trimmed text as a long when it is all digits, else null."""
    s = strip_text(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def sum_or_zero(c: str | Column) -> Column:
    """Sum that gives 0, not null, when every value is null."""
    return F.coalesce(F.sum(col_(c)), F.lit(0).cast("double"))


def fte(full: str | Column, part: str | Column) -> Column:
    """Full-time equivalent: full-time plus one third of part-time."""
    return col_(full) + col_(part) / F.lit(3.0)


def round_numeric(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every floating-point column half-even to ``digits`` decimals; other columns unchanged."""
    return df.select(*[round_half_even(F.col(f"`{c}`"), digits).alias(c) if t in ("double", "float")
                       else F.col(f"`{c}`") for c, t in df.dtypes])
