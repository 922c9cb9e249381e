"""Row positions in any order, computed without a global sort task.

A window over all rows would pull them into one partition. Instead the rows
are range-partitioned by the order, checkpointed (so that partition membership is
fixed even if a task is retried), numbered within each range, and shifted by the
running total of the earlier ranges. The offset table has one row per range
partition, a bound set by the caller, so it is broadcast. Rows that are equal
under the order share a partition, so end it with a column that tells them apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def number_in_order(df: DataFrame, order_by: Sequence[str | Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """``df`` with the 1-based, gap-free position of every row under ``order_by``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order_by)))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return (local.join(F.broadcast(offsets), "__part")
            .select(*df.columns, (F.col("__offset") + F.col("__local")).cast("bigint").alias(name)))
