"""Reshaping: pivots, repeat spreading, totals rows, zero pruning, equality and alignment.

Pivots take their column values as an argument when they are known (a
report's category list); otherwise Spark collects the distinct values of the
pivot column, whose count is the width of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .positions import number_in_order


def pivot_count(df: DataFrame, index: Sequence[str], columns: str, values: Sequence | None = None) -> DataFrame:
    """Rows per index and column value, zero-filled; rows with a null column value are dropped."""
    src = df.filter(F.col(columns).isNotNull())
    wide = src.groupBy(*index).pivot(columns, list(values) if values is not None else None).count()
    value_cols = [c for c in wide.columns if c not in index]
    return wide.fillna(0, subset=value_cols)


def pivot_mean(df: DataFrame, index: Sequence[str], columns: str, value: str,
               values: Sequence | None = None) -> DataFrame:
    """Mean of ``value`` per index and column value (null where a cell has no values)."""
    return df.groupBy(*index).pivot(columns, list(values) if values is not None else None).agg(F.avg(value))


def pivot_unique(df: DataFrame, index: Sequence[str], columns: str, value: str,
                 values: Sequence | None = None) -> DataFrame:
    """Long to wide without aggregating: a cell holding two rows is an error at run time."""
    cell = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit(f"duplicate cell pivoting {value} by {columns}"))) \
        .otherwise(F.first(value, ignorenulls=False))
    return df.groupBy(*index).pivot(columns, list(values) if values is not None else None).agg(cell)


def spread_repeats(df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[Column]) -> DataFrame:
    """Repeated values per key as columns '<value> 1' .. '<value> n' in ``order_by`` order.

    A first pass finds the key with the most values, which sets the width.
    """
    numbered = df.withColumn("__n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)))
    width = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    wide = numbered.groupBy(*keys).agg(
        F.max("__n").alias("__n"), *[F.max(F.when(F.col("__n") == i + 1, F.col(value))).alias(f"{value} {i + 1}") for i in range(width)])
    return wide.drop("__n")


def with_totals(df: DataFrame, measures: Sequence[str], flag: str = "is_total") -> DataFrame:
    """Append one row holding the sum of each measure (nulls count as 0), marked by ``flag``."""
    totals = df.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    others = [c for c in df.columns if c not in measures]
    total_row = totals.select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in others],
                              *measures, F.lit(True).alias(flag))
    return df.withColumn(flag, F.lit(False)).unionByName(total_row.select(*df.columns, flag))


def prune_zero(df: DataFrame, id_cols: Sequence[str], measure: str, column_keys: Sequence[str]) -> DataFrame:
    """Long form: drop column combinations whose measure sums to 0, then id rows whose remainder is 0."""
    live = (df.groupBy(*column_keys).agg(F.sum(F.coalesce(F.col(measure), F.lit(0))).alias("__s"))
            .filter(F.col("__s") != 0).drop("__s"))
    kept = df.join(live, list(column_keys), "left_semi")
    ids = (kept.groupBy(*id_cols).agg(F.sum(F.coalesce(F.col(measure), F.lit(0))).alias("__s"))
           .filter(F.col("__s") != 0).drop("__s"))
    return kept.join(ids, list(id_cols), "left_semi")


def tables_equal(a: DataFrame, b: DataFrame, ignore: Sequence[str] = ()) -> bool:
    """Whether two tables hold the same multiset of rows (row order and ``ignore`` columns aside)."""
    cols = [c for c in a.columns if c not in ignore]
    if sorted(cols) != sorted(c for c in b.columns if c not in ignore):
        return False
    tagged = (a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
              .unionByName(b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    diff = tagged.groupBy(*cols).agg(F.sum("__a").alias("na"), F.sum("__b").alias("nb")) \
        .filter(F.col("na") != F.col("nb"))
    return diff.isEmpty()


def align_by_position(a: DataFrame, b: DataFrame, order_a: Sequence[Column], order_b: Sequence[Column],
                      by: Sequence[str] = ()) -> DataFrame:
    """Pair the n-th row of ``a`` with the n-th row of ``b`` (per ``by`` section), full outer.

    Row positions need a total order on each side; prefer a key join whenever one exists.
    """
    def placed(df: DataFrame, order: Sequence[Column]) -> DataFrame:
        if not by:
            return number_in_order(df, order)
        return df.withColumn("position", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint"))

    return placed(a, order_a).join(placed(b, order_b), [*by, "position"], "full")


def rank_within(df: DataFrame, group: Sequence[str], order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based position within each group under ``order_by`` (ties broken by the caller's order)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order_by)).cast("int"))
