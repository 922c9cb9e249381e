"""Running distinct counts over streamed admissions and error downloads.

Applicant counts use Structured Streaming state: each row becomes up to four
(kind, id) facts, streaming de-duplication keeps each fact once (its state is
checkpointed), and a streaming aggregate counts facts per term and level.
The complete result, one row per term and level, is rewritten each batch.

Error counts need raw row counts next to distinct counts, which one streaming
aggregate cannot give; each micro-batch instead writes its partial
aggregates to a folder unique to the attempt and commits it with a marker (a
replayed batch that was committed is skipped), and the counts are aggregated
over the committed attempts when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..plans.errors import IDENTITY
from ..sources import commits
from ..session import work_dir
from ..sources.schemas import APPLICATIONS, ERROR_ROWS
from .sources import delivery_stream, run_available, table_location

APPLICANT_KEY = ("application_term", "degree_level")
APPLICANT_COUNTS = StructType([
    StructField("application_term", APPLICATIONS["application_term"].dataType),
    StructField("degree_level", StringType()),
    StructField("applicants", LongType()), StructField("applications", LongType()),
    StructField("offers", LongType()), StructField("enrolled", LongType())])


def applicant_facts(applications: DataFrame) -> DataFrame:
    """(application_term, degree_level, kind, id) facts whose distinct counts are the report."""
    facts = F.array(
        F.struct(F.lit("applicant").alias("kind"), F.col("student_id").alias("id")),
        F.struct(F.lit("application").alias("kind"), F.col("application_id").alias("id")),
        F.struct(F.lit("offer").alias("kind"), F.when(F.col("offer_flag") == 1, F.col("application_id")).alias("id")),
        F.struct(F.lit("enrolled").alias("kind"),
                 F.when(F.col("enrollment_flag") == "Y", F.col("application_id")).alias("id")))
    exploded = applications.select(*APPLICANT_KEY, F.explode(facts).alias("f"))
    return exploded.select(*APPLICANT_KEY, "f.kind", "f.id")


def count_facts(facts: DataFrame) -> DataFrame:
    kinds = (("applicant", "applicants"), ("application", "applications"), ("offer", "offers"),
             ("enrolled", "enrolled"))
    return facts.groupBy(*APPLICANT_KEY).agg(
        *[F.count_if((F.col("kind") == k) & F.col("id").isNotNull()).alias(name) for k, name in kinds])


def start_applicant_counts(applications: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    facts = applicant_facts(applications).dropDuplicates([*APPLICANT_KEY, "kind", "id"])
    counts = count_facts(facts)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id in commits.committed(batch.sparkSession, result_path):
            return
        attempt = commits.new_attempt()
        batch.write.mode("errorifexists").parquet(f"{result_path}/{int(batch_id):012d}/{attempt}")
        commits.commit(batch.sparkSession, result_path, batch_id, attempt)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_applicant_counts(spark: SparkSession, folder: str, result_path: str, checkpoint: str,
                            glob: str | None = None) -> DataFrame:
    stream = delivery_stream(spark, folder, APPLICATIONS, glob)
    run_available(start_applicant_counts(stream, result_path, checkpoint))
    return read_applicant_counts(spark, result_path)


def read_applicant_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The complete result of the latest committed batch."""
    done = commits.committed(spark, result_path)
    if not done:
        return spark.createDataFrame([], APPLICANT_COUNTS)
    last = max(done)
    return spark.read.schema(APPLICANT_COUNTS).parquet(f"{result_path}/{last:012d}/{done[last]}")


def error_batch_parts(batch: DataFrame) -> dict[str, DataFrame]:
    """Partial aggregates of one batch of error rows."""
    key = ["download_tag", "err_code"]
    return {
        "rows": batch.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")),
        "identities": batch.select("download_tag", *IDENTITY).distinct(),
        "students": batch.select(*key, "socsec1").filter(F.col("socsec1").isNotNull()).distinct(),
    }


def write_error_batch(batch: DataFrame, base: str, batch_id: int) -> None:
    """Write a batch's partial aggregates once: a committed batch id is skipped on replay."""
    spark = batch.sparkSession
    if batch_id in commits.committed(spark, base):
        return
    attempt = commits.new_attempt()
    for name, part in error_batch_parts(batch).items():
        part.write.mode("errorifexists").parquet(f"{base}/{name}/batch={int(batch_id)}/attempt={attempt}")
    commits.commit(spark, base, batch_id, attempt)


def read_error_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts over the committed attempt of every batch (uncommitted attempts are ignored)."""
    key = ["download_tag", "err_code"]
    done = commits.committed(spark, base)
    part_cols = [StructField("batch", LongType()), StructField("attempt", StringType())]
    live = spark.createDataFrame(list(done.items()), StructType(part_cols))

    def read(name: str, fields) -> DataFrame:
        schema = StructType([*fields, *part_cols])
        if not done:
            return spark.createDataFrame([], schema).drop("batch", "attempt")
        # one row per committed batch: bounded by the number of batches, so it is broadcast
        return (spark.read.schema(schema).parquet(f"{base}/{name}")
                .join(F.broadcast(live), ["batch", "attempt"], "left_semi").drop("batch", "attempt"))

    rows = read("rows", [ERROR_ROWS["download_tag"], ERROR_ROWS["err_code"], StructField("rows", LongType())]) \
        .groupBy(*key).agg(F.sum("rows").alias("rows"))
    idents = (read("identities", [ERROR_ROWS["download_tag"], *[ERROR_ROWS[c] for c in IDENTITY]]).distinct()
              .groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows")))
    studs = (read("students", [ERROR_ROWS["download_tag"], ERROR_ROWS["err_code"], ERROR_ROWS["socsec1"]])
             .distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("students")))
    out = rows.join(idents, key, "left").join(studs, key, "left")
    return out.select(*key, "rows", F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
                      F.coalesce("students", F.lit(0)).alias("students"))


def start_error_counts(error_rows: DataFrame, base: str, checkpoint: str) -> StreamingQuery:
    return (error_rows.writeStream.foreachBatch(lambda b, i: write_error_batch(b, base, i))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_error_counts(spark: SparkSession, folder: str, base: str, checkpoint: str,
                        glob: str | None = None) -> DataFrame:
    stream = delivery_stream(spark, folder, ERROR_ROWS, glob)
    run_available(start_error_counts(stream, base, checkpoint))
    return read_error_counts(spark, base)


def stream_applicant_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_applicant_counts")
    folder, name = table_location(spark, data_dir, "applications")
    return stream_applicant_counts(spark, folder, f"{out}/counts", f"{out}/checkpoint", glob=name)


def stream_error_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_error_counts")
    folder, name = table_location(spark, data_dir, "error_rows")
    return stream_error_counts(spark, folder, f"{out}/parts", f"{out}/checkpoint", glob=name)


# Expected-result SQL (DuckDB) for the final results of the streams, used by the tests.
STREAM_CURRENT_ENROLLMENT_SQL = """
SELECT * FROM term_enrollments
WHERE student_id IS NOT NULL AND term_code IS NOT NULL AND snapshot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id, term_code, snapshot ORDER BY loaded_ts DESC) = 1
"""

STREAM_APPLICANT_COUNTS_SQL = """
SELECT application_term, degree_level, count(DISTINCT student_id) AS applicants,
       count(DISTINCT application_id) AS applications,
       count(DISTINCT application_id) FILTER (WHERE offer_flag = 1) AS offers,
       count(DISTINCT application_id) FILTER (WHERE enrollment_flag = 'Y') AS enrolled
FROM applications GROUP BY ALL
"""

STREAM_ERROR_COUNTS_SQL = """
SELECT download_tag, err_code, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT err_code, socsec1, state_id, field_values FROM error_rows x
         WHERE x.download_tag = e.download_tag AND x.err_code = e.err_code)) AS distinct_rows,
       count(DISTINCT socsec1) AS students
FROM error_rows e GROUP BY download_tag, err_code
"""
