"""Transition matrices between two periods over an ordered category list.

Entities get one category per period; pairs are counted with one aggregate
and right-joined to the full grid of category pairs (a literal table whose
size is fixed by the category list, so it is broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..functions.categories import category_rank


def pair_periods(per_period: DataFrame, entity: str, period: str, value: str,
                 before, after, how: str = "inner") -> DataFrame:
    """Side-by-side ``before_<value>``/``after_<value>`` per entity (one row per entity per period in)."""
    b = per_period.filter(F.col(period) == before).select(entity, F.col(value).alias("before"))
    a = per_period.filter(F.col(period) == after).select(entity, F.col(value).alias("after"))
    return b.join(a, entity, how)


def level_grid(spark: SparkSession, levels: Sequence[str], a: str = "from_band",
               b: str = "to_band") -> DataFrame:
    rows = [(x, y) for x in levels for y in levels]
    schema = StructType([StructField(a, StringType()), StructField(b, StringType())])
    return spark.createDataFrame(rows, schema)


def level_list(spark: SparkSession, levels: Sequence[str], name: str = "band") -> DataFrame:
    schema = StructType([StructField("__ord", IntegerType()), StructField(name, StringType())])
    return spark.createDataFrame(list(enumerate(levels, 1)), schema)


def transition_matrix(pairs: DataFrame, levels: Sequence[str], from_col: str = "before",
                      to_col: str = "after", names: tuple[str, str] = ("from_band", "to_band"),
                      count_name: str = "classes") -> DataFrame:
    """Count per (from, to) over every pair of ``levels``, zero-filled."""
    spark = pairs.sparkSession
    fa, ta = names
    counts = (pairs.groupBy(F.col(from_col).alias(fa), F.col(to_col).alias(ta))
              .agg(F.count(F.lit(1)).alias(count_name)))
    grid = level_grid(spark, levels, fa, ta)
    # counts has at most len(levels)**2 rows: a proven bound, so it is the broadcast side
    return (grid.join(F.broadcast(counts), [fa, ta], "left")
            .select(fa, ta, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def change_summary(pairs: DataFrame, levels: Sequence[str], count_name: str = "classes") -> DataFrame:
    """Entities in both periods and how many moved up, down or stayed, with shares."""
    d = category_rank("after", levels) - category_rank("before", levels)
    agg = pairs.agg(F.count(F.lit(1)).alias(count_name),
                    F.count_if(d > 0).alias("grew"),
                    F.count_if(d < 0).alias("shrank"),
                    F.count_if(d == 0).alias("unchanged"))
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.col(count_name).cast("double"))
    return agg.select(count_name, "grew", "shrank", "unchanged",
                      share("grew").alias("grew_share"), share("shrank").alias("shrank_share"),
                      share("unchanged").alias("unchanged_share"))


def net_movement(pairs: DataFrame, levels: Sequence[str], name: str = "band") -> DataFrame:
    """Per level: entities before, after and the difference, zero-filled over all levels.

    Both sides come from one aggregate over (level, side) rows.
    """
    spark = pairs.sparkSession
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("before").alias(name), F.lit(True).alias("is_before")),
        F.struct(F.col("after").alias(name), F.lit(False).alias("is_before")))).alias("s")).select("s.*")
    counts = sides.groupBy(name).agg(F.count_if("is_before").alias("before"),
                                     F.count_if(~F.col("is_before")).alias("after"))
    # at most one count row per level
    out = level_list(spark, levels, name).join(F.broadcast(counts), name, "left")
    b = F.coalesce(F.col("before"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("after"), F.lit(0)).cast("bigint")
    return out.select(name, b.alias("before"), a.alias("after"), (a - b).alias("net"))
