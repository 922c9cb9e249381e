"""Idempotent merge of deliveries into a current table: the latest ``loaded_ts`` wins per key.

The current table is Parquet partitioned by ``partition_by``.  Merging a
batch rewrites only the partitions the batch touches:

1. the batch is reduced to its latest row per key (rows with a null key part
   are not merged);
2. those partitions of the current table are read (partition pruning),
   unioned with the batch and reduced again;
3. the result is written to a staging folder unique to this attempt, which
   cuts the lineage to the partitions about to be replaced, and the staging
   is committed with a marker;
4. the staged rows replace their partitions (dynamic partition overwrite);
5. the batch id is committed under ``_commits``.

Keeping the latest row is commutative, associative and idempotent, so any
order or grouping of batches, and any repeat, gives the same table.  A
restart skips committed batch ids.  A batch that was staged but not merged is
finished from its staging before any other batch reads the table, so that no
staging is older than the rows it replaces; an uncommitted staging attempt is
simply never read.  Folders starting with '_' are invisible to readers of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources import commits
from ..sources.sinks import write_table
from .dedupe import gathered, keep_latest


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str = "loaded_ts") -> DataFrame:
    keyed = df
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    return keep_latest(gathered(keyed, keys), list(keys), [order_col])


def _publish(spark: SparkSession, table_path: str, batch_id: int, attempt: str, schema: StructType,
             partition_by: Sequence[str]) -> None:
    """Put the staged partitions of a batch in place of the current ones."""
    staged = spark.read.schema(schema).parquet(_stage(table_path, batch_id, attempt)).select(*schema.fieldNames())
    write_table(staged, table_path, partition_by=partition_by, replace_partitions=True)
    commits.commit(spark, table_path, batch_id, "merged")


def _stage(table_path: str, batch_id: int, attempt: str) -> str:
    return f"{table_path}/_staging/{int(batch_id):012d}/{attempt}"


def finish_staged(spark: SparkSession, table_path: str, schema: StructType, partition_by: Sequence[str]) -> dict[int, str]:
    """Publish batches that a stopped run staged but did not merge; returns all merged batches."""
    merged_batches = commits.committed(spark, table_path)
    for waiting, attempt in commits.committed(spark, f"{table_path}/_staging").items():
        if waiting not in merged_batches:
            _publish(spark, table_path, waiting, attempt, schema, partition_by)
            merged_batches[waiting] = "merged"
    return merged_batches


def replace_partitions(rows: DataFrame, table_path: str, batch_id: int, partition_by: Sequence[str]) -> None:
    """Put ``rows`` in place of the partitions they belong to, which they may have been read from."""
    spark, attempt = rows.sparkSession, commits.new_attempt()
    write_table(rows, _stage(table_path, batch_id, attempt), partition_by=partition_by)
    commits.commit(spark, f"{table_path}/_staging", batch_id, attempt)
    _publish(spark, table_path, batch_id, attempt, rows.schema, partition_by)


def merge_latest(batch: DataFrame, table_path: str, batch_id: int, schema: StructType,
                 keys: Sequence[str], partition_by: Sequence[str], order_col: str = "loaded_ts") -> bool:
    """Merge one delivery batch; returns False when the batch id was already committed."""
    spark = batch.sparkSession
    if batch_id in commits.committed(spark, table_path):
        return False
    merged_batches = finish_staged(spark, table_path, schema, partition_by)
    if batch_id in merged_batches:
        return True
    rows = batch.select(*schema.fieldNames())
    merged = latest_rows(rows, keys, order_col)
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    # touched partitions straight from the batch rows (an aggregate; no survivorship pass needed)
    parts = [tuple(r) for r in rows.filter(keyed).select(*partition_by).distinct().collect()]
    if not parts:
        commits.commit(spark, table_path, batch_id, "empty")
        return True
    if "merged" in merged_batches.values():
        touched = F.lit(False)
        for values in parts:
            cond = F.lit(True)
            for c, v in zip(partition_by, values):
                cond = cond & F.col(c).eqNullSafe(F.lit(v))
            touched = touched | cond
        current = spark.read.schema(schema).parquet(table_path).filter(touched)
        merged = latest_rows(current.unionByName(merged), keys, order_col)
    replace_partitions(merged.select(*schema.fieldNames()), table_path, batch_id, partition_by)
    return True


def read_current(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())
