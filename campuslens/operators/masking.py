"""Consecutive pseudonyms numbered in key order, computed without a global sort task.

The distinct keys are numbered range by range (see ``operators.positions``).

Numbering in key order reveals that order: this is masking, not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .positions import number_in_order


def consecutive_ranks(keys: DataFrame, key: str, name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """(key, rank): 1-based, gap-free rank of every distinct non-null key, ascending."""
    return number_in_order(keys.select(key).dropna().distinct(), [key], name, partitions)


def pseudonym(rank_col: str, prefix: str = "Student") -> F.Column:
    """'<prefix> N' from a rank; a null rank (null key) becomes '<prefix> 0'."""
    return F.concat(F.lit(prefix + " "), F.coalesce(F.col(rank_col), F.lit(0)).cast("string"))


def pseudonymize(df: DataFrame, key: str, name: str = "pseudonym", prefix: str = "Student",
                 drop_key: bool = True) -> DataFrame:
    """Replace ``key`` by '<prefix> N', N the key's rank among the distinct keys of ``df``."""
    ranks = consecutive_ranks(df, key, "__rank").withColumnRenamed(key, "__key")
    out = df.join(ranks, df[key] == ranks["__key"], "left").drop("__key")
    out = out.withColumn(name, pseudonym("__rank", prefix)).drop("__rank")
    return out.drop(key) if drop_key else out
