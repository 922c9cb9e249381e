"""Counts, frequencies and column profiles.

Denominators are computed by aggregates and joined back on small keys
(column names), never by a window over a whole column's values, so a
high-cardinality column such as an e-mail address does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even


def as_text(df: DataFrame, c: str):
    """Value of a column as text: integers without decimals, text unchanged."""
    t = dict(df.dtypes)[c]
    return F.col(c) if t == "string" else F.col(c).cast("string")


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column_name",
                value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` (cast to text) into ``(name, value)`` rows."""
    texts = df.select(*keep, *[as_text(df, c).alias(c) for c in cols])
    return texts.unpivot(list(keep), list(cols), name, value)


def frequency(df: DataFrame, col: str, dropna: bool = False, digits: int | None = 2,
              count_name: str = "n", share_name: str = "percent", scale: float = 100.0) -> DataFrame:
    """Count and share of each value of one column (null a category unless ``dropna``).

    The denominator is one scalar computed by a separate aggregate job.
    """
    src = df.filter(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = src.count()
    share = F.try_divide(F.col(count_name) * F.lit(scale), F.lit(float(total)))
    if digits is not None:
        share = round_half_even(share, digits)
    return counts.select(col, count_name, share.alias(share_name))


def profile(df: DataFrame, cols: Sequence[str], dropna: bool = False, digits: int | None = 2,
            count_name: str = "n", share_name: str = "percent", scale: float = 100.0) -> DataFrame:
    """A frequency table for every listed column, stacked as (column_name, value, n, share).

    One unpivot and one aggregate serve all columns.  With ``dropna`` null
    values are left out of both count and denominator.
    """
    longf = long_values(df, cols)
    if dropna:
        longf = longf.filter(F.col("value").isNotNull())
    counts = longf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_name))
    totals = counts.groupBy("column_name").agg(F.sum(count_name).alias("__total"))
    share = F.col(count_name) * F.lit(scale) / F.col("__total")
    if digits is not None:
        share = round_half_even(share, digits)
    # totals has one row per profiled column: a size bound fixed by the caller's column list
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", count_name, share.alias(share_name)))
