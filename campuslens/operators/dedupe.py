"""Survivorship: choosing one row per key, numbering and flagging repeats.

``keep_first`` uses ``row_number() == 1``; Spark plans a partial
``WindowGroupLimit`` before the shuffle, so every map task already reduces a
key to its best row and a hot key ships at most one row per input partition.
Callers pass a total order (a tie-break column last) so the survivor does not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from ..functions.categories import category_rank
from ..functions.text import col_
from .match import left_join_keyed

_RN = "__rn"


def gathered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with equal ``keys`` in one partition before anything is sorted or hashed.

    For keys that hardly repeat. Reducing them where a file is scanned removes few
    rows, but holds or spills all rows of a well compressed file at once.
    """
    return df.repartition(*keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` without repeated rows (nulls equal), for wide tables with few repeats."""
    # Grouping normalises fractions first, after which Spark would no longer know where they went.
    keys = [f.name for f in df.schema if isinstance(f.dataType, (StringType, IntegralType, DateType, TimestampType))]
    return (gathered(df, keys) if keys else df).distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order_by`` (use ``desc_nulls_last`` etc. explicitly)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def keep_latest(df: DataFrame, keys: Sequence[str], ts_cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``ts_cols`` per key, nulls last."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in ts_cols])


def keep_by_priority(df: DataFrame, keys: Sequence[str], priorities: Sequence[tuple],
                     tie_break: Sequence[Column] = ()) -> DataFrame:
    """Survivor chosen by ordered categories, e.g. enrolled, then highest level, then offered.

    Each priority is ``(column, values in preferred order)`` or
    ``(column, values, null_with_unknown)``; unlisted values rank after listed
    ones and nulls last (or tied with unlisted values).  ``tie_break`` should
    end in a unique column so the survivor is deterministic.
    """
    order = [category_rank(p[0], p[1], null_with_unknown=bool(p[2]) if len(p) > 2 else False).asc()
             for p in priorities]
    return keep_first(df, keys, order + list(tie_break))


def occurrence(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
               name: str = "occurrence") -> DataFrame:
    """1-based position of each row within its key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)))


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per key; an aggregate, so a hot key is pre-counted on the map side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def flag_duplicates(df: DataFrame, keys: Sequence[str], name: str = "duplicated") -> DataFrame:
    """Mark every row whose (all non-null) key is shared by two or more rows.

    Counts come from an aggregate (pre-counted on the map side, so a hot key
    is cheap) joined back on the key; rows with a null key part are never
    flagged and skip the join entirely.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    counts = key_counts(df.filter(keyed), keys, "__n")
    joined = left_join_keyed(df, counts, keys)
    return joined.withColumn(name, F.coalesce(F.col("__n") > 1, F.lit(False))).drop("__n")


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with more than one row: rows, extra (rows - 1) and exact copies within the key."""
    all_cols = df.columns
    per_row = df.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("__copies"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("__distinct"))
            .filter(F.col("rows") > 1)
            .select(*keys, "rows", (F.col("rows") - 1).alias("extra"),
                    (F.col("rows") - F.col("__distinct")).alias("exact_copies")))


def first_present_group(groups: Sequence[str], fields: Sequence[str], present: callable,
                        label: str = "program_group") -> list[Column]:
    """Columns taken whole from the first group whose probe field is present.

    ``groups`` are column prefixes (``maj``, ``crt``...), ``fields`` suffixes
    (``desc``, ``level``...); ``present(prefix)`` gives the test.  All fields come
    from one group, never mixed, and are null when no group is present.
    """
    chosen = F.coalesce(*[
        F.when(present(g), F.struct(F.lit(g).alias(label),
                                    *[col_(f"{g}_{f}").alias(f) for f in fields]))
        for g in groups
    ])
    return [chosen[label].alias(label)] + [chosen[f].alias(f) for f in fields]
