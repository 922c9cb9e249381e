"""Access to the institutional-research tables stored as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``.  Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "students", "term_enrollments", "applications", "degrees_conferred",
    "class_sections", "aid_awards", "item_type_maps", "uploaded_lists",
    "error_rows", "report_pages", "peer_stats", "survey_questions",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the tables of one data folder: ``Tables(spark, d).students``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
