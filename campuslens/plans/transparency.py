"""Financial-transparency programme list: accreditation and licensure per programme.

Programmes offered are the distinct (CIP, description, credential) of
students' primary majors.  Hand-made accreditation and licensure lists are
keyed by CIP code, compared as exact text after stripping; null codes never
match.  Both lists are reduced to one row per (CIP, organisation) and one
flag per CIP before joining, so a programme row is never multiplied by
repeated list rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip_text
from ..sources.tables import Tables
from . import _sql


def programmes_offered(term_enrollments: DataFrame) -> DataFrame:
    return (term_enrollments
            .filter(F.col("maj_cip").isNotNull() & ~is_blank("maj_desc") & F.col("maj_degree").isNotNull())
            .select(F.col("maj_cip").alias("cip_code"), strip_text("maj_desc").alias("program"),
                    F.col("maj_degree").alias("credential"))
            .distinct())


def program_transparency(term_enrollments: DataFrame, uploaded_lists: DataFrame) -> DataFrame:
    progs = programmes_offered(term_enrollments).withColumn("cip_key", strip_text("cip_code"))
    accredited = (uploaded_lists.filter((F.col("list_kind") == "accreditation") & F.col("code").isNotNull()
                                        & F.col("label").isNotNull())
                  .select(strip_text("code").alias("cip_key"), F.col("label").alias("accrediting_organization"))
                  .distinct())
    licensed = (uploaded_lists.filter((F.col("list_kind") == "licensure") & F.col("code").isNotNull())
                .groupBy(strip_text("code").alias("cip_key"))
                .agg(F.max(F.col("label") == "Y").alias("meets")))
    out = progs.join(accredited, "cip_key", "left").join(licensed, "cip_key", "left")
    return out.select(
        "cip_code", "program", "credential", "accrediting_organization",
        F.when(F.col("accrediting_organization").isNotNull(), "Y").otherwise("N").alias("accredited"),
        F.when(F.coalesce("meets", F.lit(False)), "Y").otherwise("N").alias("meets_state_requirements"))


def program_transparency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return program_transparency(t.term_enrollments, t.uploaded_lists)


# Expected-result SQL (DuckDB), used by the tests.
PROGRAM_TRANSPARENCY_SQL = f"""
WITH p AS (SELECT DISTINCT maj_cip AS cip_code, {_sql.strip('maj_desc')} AS program, maj_degree AS credential
           FROM term_enrollments
           WHERE maj_cip IS NOT NULL AND maj_degree IS NOT NULL AND NOT {_sql.blank('maj_desc')}),
a AS (SELECT DISTINCT {_sql.strip('code')} AS k, label FROM uploaded_lists
      WHERE list_kind = 'accreditation' AND code IS NOT NULL AND label IS NOT NULL),
l AS (SELECT {_sql.strip('code')} AS k, bool_or(label = 'Y') AS meets FROM uploaded_lists
      WHERE list_kind = 'licensure' AND code IS NOT NULL GROUP BY 1)
SELECT p.cip_code, p.program, p.credential, a.label AS accrediting_organization,
       CASE WHEN a.label IS NULL THEN 'N' ELSE 'Y' END AS accredited,
       CASE WHEN coalesce(l.meets, false) THEN 'Y' ELSE 'N' END AS meets_state_requirements
FROM p LEFT JOIN a ON a.k = {_sql.strip('p.cip_code')} LEFT JOIN l ON l.k = {_sql.strip('p.cip_code')}
"""
