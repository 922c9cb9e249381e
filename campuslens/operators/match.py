"""Matching tables: reconciliation, membership flags, exclusion and reference checks.

All matches are equi-joins.  Null keys never match (SQL equality) unless a
caller asks for null-safe equality.  Membership is tested against distinct
keys, so a flag never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_members(a: DataFrame, b: DataFrame, keys: Sequence[str], name: str = "found",
                 b_keys: Sequence[str] | None = None) -> DataFrame:
    """Add a boolean column: the row's (non-null) key occurs in ``b``."""
    b_keys = list(b_keys or keys)
    marks = (b.select(*[F.col(bk).alias(f"__m_{k}") for k, bk in zip(keys, b_keys)])
             .dropna().distinct().withColumn("__hit", F.lit(True)))
    cond = [a[k] == marks[f"__m_{k}"] for k in keys]
    return (a.join(marks, cond, "left")
            .withColumn(name, F.coalesce(F.col("__hit"), F.lit(False)))
            .drop("__hit", *[f"__m_{k}" for k in keys]))


def reconcile(a: DataFrame, b: DataFrame, keys: Sequence[str], name: str = "match",
              b_keys: Sequence[str] | None = None) -> DataFrame:
    """Label each row of ``a`` 'both' when ``b`` holds its full key, else 'left_only'."""
    flagged = flag_members(a, b, keys, "__both", b_keys)
    return flagged.withColumn(name, F.when(F.col("__both"), "both").otherwise("left_only")).drop("__both")


def missing_from(a: DataFrame, b: DataFrame, keys: Sequence[str],
                 b_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` with no partner in ``b`` (null keys have no partner)."""
    b_keys = list(b_keys or keys)
    bb = b.select(*[F.col(bk).alias(f"__m_{k}") for k, bk in zip(keys, b_keys)])
    return a.join(bb, [a[k] == bb[f"__m_{k}"] for k in keys], "left_anti")


def unknown_references(a: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Distinct non-null codes of ``a`` absent from ``dim``; empty means the check passed."""
    codes = a.select(key).dropna().distinct()
    return missing_from(codes, dim, [key], [dim_key or key])


def require_known(a: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> None:
    """Raise when ``a`` holds a code that ``dim`` does not know."""
    bad = unknown_references(a, dim, key, dim_key)
    if not bad.isEmpty():
        sample = [r[0] for r in bad.limit(20).collect()]
        raise ValueError(f"unknown {key} values, e.g. {sample}")


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after counting that it holds at most ``max_rows`` rows.

    Use for reference tables (code maps, catalogues) joined on keys that may
    be hot in the large side: a broadcast join cannot skew.  Beyond the bound
    the plain DataFrame is returned and the join shuffles (with AQE skew
    splitting).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def left_join_keyed(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where rows with a null key bypass the shuffle.

    Null keys never match, so those rows are unioned back with null right-hand
    columns instead of all hashing to one shuffle partition.  ``right`` must be
    unique on ``keys`` for the result to keep one row per left row.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    matched = left.filter(has_key).join(right, list(keys), "left")
    extra = [c for c in right.columns if c not in keys]
    unmatched = left.filter(~has_key).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra])
    return matched.unionByName(unmatched).select(*left.columns, *extra)
