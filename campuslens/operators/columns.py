"""Column-level helpers: picking, naming and de-duplicating by column lists.

Column lists are computed on the driver from the schema (metadata only);
the work stays in one ``select`` or one aggregate.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .dedupe import keep_first


def select_matching(df: DataFrame, keywords: Sequence[str] = (), pattern: str | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus those whose name contains a keyword (case-insensitive) or matches ``pattern``."""
    rx = re.compile(pattern) if pattern else None
    chosen = [c for c in df.columns if c not in keep and (
        any(k.lower() in c.lower() for k in keywords) or (rx is not None and rx.search(c)))]
    return df.select(*[F.col(f"`{c}`") for c in (*keep, *chosen)])


def normalize_headers(df: DataFrame, canonical: Mapping[str, str] = (), unnamed: str = "column_",
                      sort: bool = False) -> DataFrame:
    """Rename columns matching a canonical name case-insensitively, name blank ones, optionally sort."""
    lookup = {k.lower(): v for k, v in dict(canonical).items()}
    names = []
    for i, c in enumerate(df.columns):
        if not c.strip():
            names.append(f"{unnamed}{i}")
        else:
            names.append(lookup.get(c.strip().lower(), c))
    out = df.toDF(*names)
    return out.select(*[F.col(f"`{c}`") for c in sorted(names)]) if sort else out


def dedupe_ignoring(df: DataFrame, ignore: Sequence[str] = (), pattern: str | None = None,
                    order_by: Sequence[Column] = ()) -> DataFrame:
    """One row per combination of all columns except ``ignore`` / those matching ``pattern``.

    With ``order_by`` the first row in that order survives; without it the
    surviving values of ignored columns are unspecified, so pass an order
    whenever they are output.
    """
    rx = re.compile(pattern) if pattern else None
    keys = [c for c in df.columns if c not in ignore and not (rx is not None and rx.search(c))]
    if not order_by:
        return df.dropDuplicates(keys)
    return keep_first(df, keys, list(order_by))


def transpose_answers(answers: DataFrame, key: str, value: str, keys_in_order: Sequence) -> DataFrame:
    """One row, one column per key (in the given order): a filled questionnaire as a template row."""
    return answers.groupBy().pivot(key, list(keys_in_order)).agg(F.first(value))


def format_summary(template: str, *cols: Column) -> Column:
    """Summary sentence from a printf-style template (numbers formatted by the caller)."""
    return F.format_string(template, *cols)


def thousands(c: Column) -> Column:
    """Integer with thousands separators: 12345 -> '12,345'."""
    return F.format_number(c.cast("double"), 0)


def one_decimal_percent(c: Column) -> Column:
    """Share as a one-decimal percent: 0.1234 -> '12.3%'."""
    return F.concat(F.format_number(c * F.lit(100.0), 1), F.lit("%"))


def section_name(c: Column, limit: int = 31) -> Column:
    """Section (sheet) names are at most 31 characters."""
    return F.substring(c, 1, limit)


def skip_rows(df: DataFrame, n: int, order_by: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Drop the first ``n`` rows (per ``by`` group) in ``order_by`` order, e.g. a blank or title row."""
    w = Window.partitionBy(*by).orderBy(*order_by) if by else Window.orderBy(*order_by)
    return df.withColumn("__pos", F.row_number().over(w)).filter(F.col("__pos") > n).drop("__pos")


def skip_columns(df: DataFrame, k: int) -> DataFrame:
    """Drop the first ``k`` columns by position."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[k:]])


def stack(frames: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Union by column name (absent columns null-filled), each row tagged with its frame's name."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def union_keys(frames: Sequence[tuple[DataFrame, str]], name: str = "key", distinct: bool = True) -> DataFrame:
    """One key column gathered from several frames (each with its own column name), nulls dropped."""
    out = None
    for df, col in frames:
        keys = df.select(F.col(f"`{col}`").alias(name)).dropna()
        out = keys if out is None else out.union(keys)
    return out.distinct() if distinct else out
