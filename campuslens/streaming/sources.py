"""File-stream sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.tables import table_path


def delivery_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``), as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name to match) to stream a whole table, stored as one file or as a folder of part files."""
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    return (data_dir, f"{name}.parquet") if len(files) == 1 and files[0].endswith(f"/{name}.parquet") else (path, None)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
