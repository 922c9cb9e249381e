"""Landing term-snapshot deliveries: validated ingest and the current-enrollment table.

``ingest_term_snapshots`` reads delivered files with the declared schema,
quarantines invalid rows with a reason and writes the valid, de-duplicated
rows partitioned by term and snapshot, replacing only the partitions written.
Rows that earlier deliveries brought into these partitions stay, and a row
that is delivered again is not added again, so late deliveries complete a
term and a rerun after a stop gives the same table. The new partitions are
complete in a staging folder before they take the place of those they were read from.

``current_enrollment_upsert`` merges deliveries into a current table that
keeps the latest delivery per student, term and snapshot (see
``operators.upsert``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.terms import term_code_of
from ..operators.dedupe import distinct_rows
from ..operators.upsert import finish_staged, merge_latest, read_current, replace_partitions
from ..session import work_dir
from ..sources.commits import exists
from ..sources.schemas import ENROLLMENT_KEY, TERM_ENROLLMENTS
from ..sources.sinks import read_back
from ..sources.tables import table_path

# Valid snapshot names and the largest plausible credit load of a term.
SNAPSHOTS = ("CENSUS", "END")
MAX_UNITS = 40.0
PARTITIONS = ("term_code", "snapshot")
QUARANTINE = StructType(TERM_ENROLLMENTS.fields + [StructField("reason", StringType())])


def invalid_reason(df: DataFrame) -> Column:
    """Why a delivered row cannot be loaded, or null when it is valid (first failed rule wins)."""
    units = F.col("units_taken")
    return (F.when(F.col("student_id").isNull(), "missing student_id")
            .when(~F.coalesce(term_code_of("term_desc") == F.col("term_code"), F.lit(False)),
                  "term_code does not match term_desc")
            .when(~F.coalesce(F.col("snapshot").isin(*SNAPSHOTS), F.lit(False)), "unknown snapshot")
            .when(units.isNotNull() & ~units.between(0.0, MAX_UNITS), "units_taken out of range"))


def with_stored(delivered: DataFrame, table: str, by: Sequence[str]) -> DataFrame:
    """``delivered`` and what ``table`` has besides in the same partitions."""
    spark = delivered.sparkSession
    if not exists(spark, table):
        return delivered
    stored = read_back(delivered, table).join(delivered.select(*by).distinct(), list(by), "left_semi")
    return stored.select(*delivered.columns).exceptAll(delivered).union(delivered)


def complete_partitions(delivered: DataFrame, table: str, by: Sequence[str]) -> None:
    """Add ``delivered`` to the partitions of ``table``; a stop at any point loses no stored row."""
    merged = finish_staged(delivered.sparkSession, table, delivered.schema, by)
    replace_partitions(with_stored(delivered, table, by), table, max(merged, default=-1) + 1, by)


def ingest_term_snapshots(spark: SparkSession, source_path: str, table: str, quarantine: str) -> DataFrame:
    """Validate and land delivered snapshot files; returns the landed table."""
    delivered = spark.read.schema(TERM_ENROLLMENTS).parquet(source_path)
    checked = delivered.withColumn("reason", invalid_reason(delivered))
    valid = distinct_rows(checked.filter(F.col("reason").isNull()).drop("reason"))
    complete_partitions(valid, table, PARTITIONS)
    bad = checked.filter(F.col("reason").isNotNull())
    complete_partitions(bad, quarantine, ("reason",))
    return read_back(valid, table)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(quarantine)


def delivery_batches(deliveries: DataFrame, period: str = "year") -> tuple[DataFrame, list]:
    """Label each row with its delivery batch (the load period of ``loaded_ts``) and list the labels."""
    labelled = deliveries.withColumn("__batch", F.date_trunc(period, "loaded_ts"))
    labels = [r[0] for r in labelled.select("__batch").distinct().collect()]
    return labelled, labels


def current_enrollment_upsert(deliveries: DataFrame, table: str, period: str = "year",
                              newest_first: bool = True) -> DataFrame:
    """Merge deliveries batch by batch (by load period) into the current table and return it.

    Batches are applied newest first by default, to show that arrival order
    does not matter: older rows arriving later never replace newer ones.
    """
    spark = deliveries.sparkSession
    labelled, labels = delivery_batches(deliveries, period)
    ordered = sorted(labels, key=lambda v: (v is None, v), reverse=newest_first)
    for i, label in enumerate(ordered):
        cond = F.col("__batch").isNull() if label is None else (F.col("__batch") == F.lit(label))
        merge_latest(labelled.filter(cond), table, i, TERM_ENROLLMENTS, ENROLLMENT_KEY, PARTITIONS)
    return read_current(spark, table, TERM_ENROLLMENTS)


def ingest_term_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "ingest_term_snapshots")
    return ingest_term_snapshots(spark, table_path(data_dir, "term_enrollments"),
                                 f"{out}/term_enrollments", f"{out}/quarantine")


def current_enrollment_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "current_enrollment_upsert")
    deliveries = spark.read.schema(TERM_ENROLLMENTS).parquet(table_path(data_dir, "term_enrollments"))
    return current_enrollment_upsert(deliveries, f"{out}/current")


# Expected-result SQL (DuckDB) for the landed tables, used by the tests.
INGEST_TERM_SNAPSHOTS_SQL = """
SELECT DISTINCT * FROM term_enrollments
WHERE student_id IS NOT NULL AND snapshot IN ('CENSUS', 'END')
  AND (units_taken IS NULL OR units_taken BETWEEN 0 AND 40)
  AND regexp_matches(term_desc, '^[0-9]{4} (Spring|Summer|Fall)$')
  AND term_code = CAST('1' || substr(term_desc, 3, 2) ||
        CASE WHEN term_desc LIKE '%Spring' THEN '2' WHEN term_desc LIKE '%Summer' THEN '6' ELSE '8' END AS INTEGER)
"""

CURRENT_ENROLLMENT_UPSERT_SQL = """
SELECT * FROM term_enrollments
WHERE student_id IS NOT NULL AND term_code IS NOT NULL AND snapshot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id, term_code, snapshot ORDER BY loaded_ts DESC) = 1
"""
