"""Streaming upkeep of the current-enrollment table.

Each micro-batch of delivered rows is merged into the current table with
``operators.upsert.merge_latest``: the latest ``loaded_ts`` per (student,
term, snapshot) wins whatever the arrival order, so rows that arrive months
late still replace older ones.  No streaming state or watermark is needed -
the table is the state - and the merge is idempotent per batch id, so a batch
replayed after a restart is skipped.  One table belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.upsert import merge_latest, read_current
from ..plans.ingest import PARTITIONS
from ..session import work_dir
from ..sources.schemas import ENROLLMENT_KEY, TERM_ENROLLMENTS
from .sources import delivery_stream, run_available, table_location


def start_current_enrollment(deliveries: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, batch_id, TERM_ENROLLMENTS, ENROLLMENT_KEY, PARTITIONS)

    writer = deliveries.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_current_enrollment(spark: SparkSession, folder: str, table: str, checkpoint: str,
                              glob: str | None = None) -> DataFrame:
    """Process every delivery available now and return the current table."""
    stream = delivery_stream(spark, folder, TERM_ENROLLMENTS, glob)
    run_available(start_current_enrollment(stream, table, checkpoint))
    return read_current(spark, table, TERM_ENROLLMENTS)


def stream_current_enrollment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_current_enrollment")
    folder, name = table_location(spark, data_dir, "term_enrollments")
    return stream_current_enrollment(spark, folder, f"{out}/current", f"{out}/checkpoint", glob=name)
