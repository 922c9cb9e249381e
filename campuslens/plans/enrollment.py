"""Reports over term enrollment snapshots.

``term_enrollments`` holds one row per student, term and snapshot (CENSUS or
END) as delivered: exact repeated rows, re-deliveries with a later
``loaded_ts`` and late loads all occur.  Reports pick the latest delivery
per key where a single row must speak for a student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import term_code_year
from ..functions.text import fold_punctuation, is_blank, not_equal_keep_null, recode, strip_text
from ..operators.dedupe import distinct_rows, duplicate_report, first_present_group, keep_first, keep_latest
from ..operators.profile import frequency
from ..sources.tables import Tables
from . import _sql

PROGRAM_GROUPS = ("maj", "crt", "cos", "sp", "min", "mj2")
PROGRAM_FIELDS = ("desc", "level", "degree", "cip")
# Programme levels that lead to a degree, in both spellings of the registry, and certificates that do not.
DEGREE_SEEKING_LEVELS = ("BA", "BACH", "CE", "CERT", "CO", "COS", "DO", "DOCT", "ED", "EDS", "JD", "MA", "MAST", "MD")
UNCOUNTED_CERTIFICATES = ("92.0005", "92.0006")
ENROLLMENT_KEY = ("student_id", "term_code", "snapshot")


def census(te: DataFrame, term_code: int | None = None) -> DataFrame:
    df = te.filter(F.col("snapshot") == "CENSUS")
    return df if term_code is None else df.filter(F.col("term_code") == term_code)


def latest_term_record(term_enrollments: DataFrame) -> DataFrame:
    """Each student's CENSUS row of the greatest term, latest delivery."""
    rows = census(term_enrollments).filter(F.col("student_id").isNotNull()).select(
        "student_id", "term_code", "primary_program", "academic_career", "full_part", "loaded_ts")
    return keep_first(rows, ["student_id"], [F.col("term_code").desc(), F.col("loaded_ts").desc()])


def distinct_enrollment_rows(term_enrollments: DataFrame) -> DataFrame:
    """The table with exact repeated rows removed (nulls equal)."""
    return distinct_rows(term_enrollments)


def duplicate_key_report(term_enrollments: DataFrame) -> DataFrame:
    """Keys (student, term, snapshot) with more than one row."""
    return duplicate_report(term_enrollments, list(ENROLLMENT_KEY))


def term_headcount_pivot(term_enrollments: DataFrame) -> DataFrame:
    """Distinct CENSUS students per term, wide by career (UGRD, GRAD, LAW, MED) plus total.

    Two aggregates: first one row per (term, student) with career flags, then
    sums per term, so no multi-distinct expansion and a busy term is
    pre-aggregated on the map side.
    """
    careers = ("UGRD", "GRAD", "LAW", "MED")
    per_student = (census(term_enrollments).filter(F.col("student_id").isNotNull())
                   .groupBy("term_code", "student_id")
                   .agg(*[F.max((F.col("academic_career") == c).cast("int")).alias(c.lower())
                          for c in careers]))
    return per_student.groupBy("term_code").agg(
        *[F.coalesce(F.sum(c.lower()), F.lit(0)).cast("bigint").alias(c.lower()) for c in careers],
        F.count(F.lit(1)).alias("total"))


def withdrawals_by_term(term_enrollments: DataFrame) -> DataFrame:
    """END-snapshot rows and distinct withdrawn, cancelled and all students per term and career."""
    end = term_enrollments.filter(F.col("snapshot") == "END")
    per_student = end.groupBy("term_code", "academic_career", "student_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("withdraw_cancel") == "W").cast("int")).alias("w"),
        F.max((F.col("withdraw_cancel") == "C").cast("int")).alias("c"))
    known = F.col("student_id").isNotNull()
    return per_student.groupBy("term_code", "academic_career").agg(
        F.sum("n").alias("rows"),
        F.count_if(known & (F.col("w") == 1)).alias("withdrawn"),
        F.count_if(known & (F.col("c") == 1)).alias("cancelled"),
        F.count_if(known).alias("students"))


def _career_at(te: DataFrame, term_code: int) -> DataFrame:
    rows = census(te, term_code).filter(F.col("student_id").isNotNull()).select(
        "student_id", "academic_career", "loaded_ts")
    return keep_latest(rows, ["student_id"], ["loaded_ts"]).drop("loaded_ts")


def enrollment_snapshot_diff(term_enrollments: DataFrame, old_term: int = 1238,
                             new_term: int = 1248) -> DataFrame:
    """Students gone, persisting and new between two CENSUS terms, per career.

    Gone students count under their old career, persisting and new ones under
    their new career; null is a career.
    """
    old = _career_at(term_enrollments, old_term).withColumnRenamed("academic_career", "old_career") \
        .withColumn("in_old", F.lit(True))
    new = _career_at(term_enrollments, new_term).withColumnRenamed("academic_career", "new_career") \
        .withColumn("in_new", F.lit(True))
    both = old.join(new, "student_id", "full")
    gone = (both.filter(F.col("in_new").isNull()).groupBy(F.col("old_career").alias("career"))
            .agg(F.count(F.lit(1)).alias("gone")))
    kept = (both.filter(F.col("in_new")).groupBy(F.col("new_career").alias("career"))
            .agg(F.count_if(F.col("in_old")).alias("persisting"),
                 F.count_if(F.col("in_old").isNull()).alias("new")))
    g = gone.withColumnRenamed("career", "g_career")
    out = g.join(kept, g["g_career"].eqNullSafe(kept["career"]), "full")
    return out.select(F.coalesce(F.col("career"), F.col("g_career")).alias("career"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("gone", "persisting", "new")])


def first_present_program(term_enrollments: DataFrame) -> DataFrame:
    """Per distinct row, all four fields of the first program group with a non-blank description."""
    rows = distinct_rows(term_enrollments)
    return rows.select("student_id", "term_code", "snapshot", "loaded_ts",
                       *first_present_group(PROGRAM_GROUPS, PROGRAM_FIELDS,
                                            lambda g: ~is_blank(f"{g}_desc")))


def unduplicated_headcount(term_enrollments: DataFrame, uploaded_lists: DataFrame,
                           term_code: int = 1248, snapshot: str = "CENSUS") -> DataFrame:
    """Degree-seeking, non-audit, not withdrawn students of one term per career and level.

    Excluded students (``excluded`` lists) are removed before counting; each
    student's latest delivery decides career (non-UGRD becomes GRAD) and the
    degree level of the first program group with a description.
    """
    te = term_enrollments.filter((F.col("term_code") == term_code) & (F.col("snapshot") == snapshot))
    te = te.filter((F.col("form_of_study") == "Degree Seeking")
                   & ~F.col("audit_only").eqNullSafe("Y")
                   & ~F.coalesce(F.col("withdraw_cancel").isin("W", "C"), F.lit(False))
                   & F.col("student_id").isNotNull())
    excluded = uploaded_lists.filter(F.col("list_kind") == "excluded").select("student_id").dropna()
    te = te.join(excluded, "student_id", "left_anti")
    career = (F.when(F.col("academic_career") == "UGRD", F.lit("UGRD"))
              .when(F.col("academic_career").isNotNull(), F.lit("GRAD")))
    level = first_present_group(PROGRAM_GROUPS, ("level",), lambda g: ~is_blank(f"{g}_desc"))[1]
    rows = te.select("student_id", "loaded_ts", career.alias("academic_career"), level.alias("degree_level"))
    latest = keep_latest(rows, ["student_id"], ["loaded_ts"])
    return latest.groupBy("academic_career", "degree_level").agg(F.count(F.lit(1)).alias("headcount"))


def annual_degree_seeking_headcount(term_enrollments: DataFrame, uploaded_lists: DataFrame) -> DataFrame:
    """Distinct degree-seeking students per academic year (fall to summer) and career, for the federal aid report.

    The latest census delivery of a term speaks for the student. Students count
    if they take units for credit and their first programme has a degree-seeking
    level; certificates in ``UNCOUNTED_CERTIFICATES`` do not lead to a degree.
    """
    excluded = uploaded_lists.filter(F.col("list_kind") == "excluded").select("student_id").dropna()
    _, level, cip = first_present_group(PROGRAM_GROUPS, ("level", "cip"), lambda g: ~is_blank(f"{g}_desc"))
    rows = census(term_enrollments).select(
        "student_id", "term_code", "loaded_ts", "units_taken", "audit_only", "withdraw_cancel", level, cip,
        F.when(F.col("academic_career") == "UGRD", "UGRD").otherwise("GRAD").alias("academic_career"))
    latest = keep_latest(rows, ["student_id", "term_code"], ["loaded_ts"])
    uncounted = (F.col("level") == "CERT") & F.coalesce(F.col("cip").isin(*UNCOUNTED_CERTIFICATES), F.lit(False))
    counted = latest.filter((F.col("units_taken") > 0) & (F.col("audit_only") == "N") & not_equal_keep_null("withdraw_cancel", "C")
                            & F.col("level").isin(*DEGREE_SEEKING_LEVELS) & ~uncounted)
    start = term_code_year("term_code") - F.when(F.col("term_code") % 10 == 8, 0).otherwise(1)
    return (counted.join(excluded, "student_id", "left_anti")
            .groupBy(F.concat_ws("-", start, start + 1).alias("academic_year"), "academic_career")
            .agg(F.count_distinct("student_id").alias("headcount")))


def major_migration_matrix(term_enrollments: DataFrame, from_term: int = 1238,
                           to_term: int = 1248) -> DataFrame:
    """Students per (from_program, to_program) between two fall censuses, zero-filled.

    The zero-filled grid spans the programs observed among students present in
    both terms (null included), so its size is the square of the program
    catalogue, independent of row counts; it is built from the two distinct
    program lists and left-joined to the sparse counts.
    """
    def program_at(term: int) -> DataFrame:
        rows = census(term_enrollments, term).filter(F.col("student_id").isNotNull()) \
            .select("student_id", "primary_program", "loaded_ts")
        return keep_latest(rows, ["student_id"], ["loaded_ts"]).drop("loaded_ts")

    pairs = (program_at(from_term).withColumnRenamed("primary_program", "from_program")
             .join(program_at(to_term).withColumnRenamed("primary_program", "to_program"), "student_id"))
    counts = pairs.groupBy("from_program", "to_program").agg(F.count(F.lit(1)).alias("students"))
    # the program list comes from the (small) aggregated pairs, not from the rows again
    programs = counts.select(F.explode(F.array("from_program", "to_program")).alias("p")).distinct()
    grid = programs.select(F.col("p").alias("from_program")).crossJoin(
        programs.select(F.col("p").alias("to_program")))
    cells = counts.select(F.col("from_program").alias("cf"), F.col("to_program").alias("ct"),
                          F.col("students").alias("n"))
    out = grid.join(cells, [F.col("from_program").eqNullSafe(F.col("cf")),
                            F.col("to_program").eqNullSafe(F.col("ct"))], "left")
    return out.select("from_program", "to_program", F.coalesce("n", F.lit(0)).cast("bigint").alias("students"))


def fall_retention_rates(term_enrollments: DataFrame, last_entry_term: int = 1238) -> DataFrame:
    """Share of each fall's new undergraduates enrolled (not withdrawn) the next fall."""
    c = census(term_enrollments).filter(F.col("student_id").isNotNull())
    fall = (F.col("term_code") % 10 == 8)
    cohort = (c.filter(fall & (F.col("term_code") <= last_entry_term)
                       & (F.col("academic_career") == "UGRD") & (F.col("new_return_status") == "New"))
              .select(F.col("term_code").alias("entry_term"), "student_id").distinct())
    back = (c.filter(fall & ~F.coalesce(F.col("withdraw_cancel").isin("W", "C"), F.lit(False)))
            .select((F.col("term_code") - 10).alias("entry_term"), "student_id").distinct()
            .withColumn("back", F.lit(1)))
    joined = cohort.join(back, ["entry_term", "student_id"], "left")
    out = joined.groupBy("entry_term").agg(F.count(F.lit(1)).alias("cohort"),
                                           F.count("back").alias("retained"))
    return out.withColumn("rate", F.col("retained") / F.col("cohort"))


def approx_distinct_students_by_term(term_enrollments: DataFrame, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per term and snapshot, with exact row counts.

    There are few (term, snapshot) groups, so one sketch per group is small and
    student ids never need to be shuffled; rsd 0.008 keeps the 2% bound at
    about 2.5 standard errors.
    """
    return term_enrollments.groupBy("term_code", "snapshot").agg(
        F.approx_count_distinct("student_id", rsd).alias("students"),
        F.count(F.lit(1)).alias("rows"))


# Country-name variants unified in international counts.
COUNTRY_VARIANTS = {
    "Korea, Republic of": "South Korea",
    "South Korea": "South Korea",
    "Republic of Korea": "South Korea",
    "Viet Nam": "Vietnam",
}


def unify_country(c) -> F.Column:
    """Stripped citizenship country with apostrophes folded and name variants unified."""
    return recode(fold_punctuation(strip_text(c)), COUNTRY_VARIANTS)


def international_by_country(term_enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct Nonresident Alien students per term and unified citizenship country."""
    intl = (students.filter(F.col("race_ethnicity") == "Nonresident Alien")
            .select("student_id", unify_country("citizenship_country").alias("country")))
    rows = census(term_enrollments).select("term_code", "student_id").dropna(subset=["student_id"])
    return (rows.join(intl, "student_id").select("term_code", "country", "student_id").distinct()
            .groupBy("term_code", "country").agg(F.count(F.lit(1)).alias("students")))


def column_frequency(term_enrollments: DataFrame, students: DataFrame, term_code: int = 1248,
                     dropna: bool = False) -> DataFrame:
    """Count and percent of each race label among distinct CENSUS students of a term."""
    ids = census(term_enrollments, term_code).select("student_id").dropna().distinct()
    people = ids.join(students.select("student_id", "race_ethnicity"), "student_id", "left")
    return frequency(people, "race_ethnicity", dropna=dropna)


def latest_term_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_term_record(Tables(spark, data_dir).term_enrollments)


def distinct_enrollment_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_enrollment_rows(Tables(spark, data_dir).term_enrollments)


def duplicate_key_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_key_report(Tables(spark, data_dir).term_enrollments)


def term_headcount_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_headcount_pivot(Tables(spark, data_dir).term_enrollments)


def withdrawals_by_term_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return withdrawals_by_term(Tables(spark, data_dir).term_enrollments)


def enrollment_snapshot_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_snapshot_diff(Tables(spark, data_dir).term_enrollments)


def first_present_program_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_present_program(Tables(spark, data_dir).term_enrollments)


def unduplicated_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return unduplicated_headcount(t.term_enrollments, t.uploaded_lists)


def annual_degree_seeking_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return annual_degree_seeking_headcount(t.term_enrollments, t.uploaded_lists)


def major_migration_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return major_migration_matrix(Tables(spark, data_dir).term_enrollments)


def fall_retention_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fall_retention_rates(Tables(spark, data_dir).term_enrollments)


def approx_distinct_students_by_term_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_students_by_term(Tables(spark, data_dir).term_enrollments)


def international_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return international_by_country(t.term_enrollments, t.students)


def column_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return column_frequency(t.term_enrollments, t.students)


# Expected-result SQL (DuckDB) for the reports above, used by the tests.
LATEST_TERM_RECORD_SQL = """
SELECT student_id, term_code, primary_program, academic_career, full_part, loaded_ts
FROM term_enrollments WHERE snapshot = 'CENSUS' AND student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY term_code DESC, loaded_ts DESC) = 1
"""

DISTINCT_ENROLLMENT_ROWS_SQL = "SELECT DISTINCT * FROM term_enrollments"

DUPLICATE_KEY_REPORT_SQL = """
SELECT student_id, term_code, snapshot, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies) - 1 AS BIGINT) AS extra, CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies
FROM (SELECT *, count(*) AS copies FROM term_enrollments GROUP BY ALL) g
GROUP BY student_id, term_code, snapshot HAVING sum(copies) > 1
"""

TERM_HEADCOUNT_PIVOT_SQL = """
SELECT term_code,
  count(DISTINCT student_id) FILTER (WHERE academic_career = 'UGRD') AS ugrd,
  count(DISTINCT student_id) FILTER (WHERE academic_career = 'GRAD') AS grad,
  count(DISTINCT student_id) FILTER (WHERE academic_career = 'LAW') AS law,
  count(DISTINCT student_id) FILTER (WHERE academic_career = 'MED') AS med,
  count(DISTINCT student_id) AS total
FROM term_enrollments WHERE snapshot = 'CENSUS' AND student_id IS NOT NULL GROUP BY term_code
"""

WITHDRAWALS_BY_TERM_SQL = """
SELECT term_code, academic_career, count(*) AS rows,
  count(DISTINCT student_id) FILTER (WHERE withdraw_cancel = 'W') AS withdrawn,
  count(DISTINCT student_id) FILTER (WHERE withdraw_cancel = 'C') AS cancelled,
  count(DISTINCT student_id) AS students
FROM term_enrollments WHERE snapshot = 'END' GROUP BY term_code, academic_career
"""

ENROLLMENT_SNAPSHOT_DIFF_SQL = """
WITH side AS (
  SELECT term_code, student_id, academic_career FROM term_enrollments
  WHERE snapshot = 'CENSUS' AND term_code IN (1238, 1248) AND student_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY term_code, student_id ORDER BY loaded_ts DESC) = 1),
o AS (SELECT * FROM side WHERE term_code = 1238), n AS (SELECT * FROM side WHERE term_code = 1248),
g AS (SELECT o.academic_career AS career, count(*) AS gone FROM o ANTI JOIN n USING (student_id) GROUP BY 1),
k AS (SELECT n.academic_career AS career, count(o.student_id) AS persisting,
             count(*) - count(o.student_id) AS new
      FROM n LEFT JOIN o USING (student_id) GROUP BY 1)
SELECT coalesce(k.career, g.career) AS career, CAST(coalesce(g.gone, 0) AS BIGINT) AS gone,
       CAST(coalesce(k.persisting, 0) AS BIGINT) AS persisting, CAST(coalesce(k.new, 0) AS BIGINT) AS new
FROM g FULL JOIN k ON g.career IS NOT DISTINCT FROM k.career
"""

_FIRST_GROUP = " ".join(
    f"WHEN NOT {_sql.blank(g + '_desc')} THEN {{'program_group': '{g}', 'desc': {g}_desc, "
    f"'level': {g}_level, 'degree': {g}_degree, 'cip': {g}_cip}}"
    for g in PROGRAM_GROUPS)

FIRST_PRESENT_PROGRAM_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM term_enrollments),
p AS (SELECT student_id, term_code, snapshot, loaded_ts, CASE {_FIRST_GROUP} END AS g FROM d)
SELECT student_id, term_code, snapshot, loaded_ts, g.program_group AS program_group, g.desc AS "desc",
       g.level AS level, g.degree AS degree, g.cip AS cip FROM p
"""

UNDUPLICATED_HEADCOUNT_SQL = f"""
WITH r AS (
  SELECT student_id, loaded_ts,
         CASE WHEN academic_career = 'UGRD' THEN 'UGRD' WHEN academic_career IS NOT NULL THEN 'GRAD' END
           AS academic_career,
         (CASE {_FIRST_GROUP} END).level AS degree_level
  FROM term_enrollments
  WHERE term_code = 1248 AND snapshot = 'CENSUS' AND form_of_study = 'Degree Seeking'
    AND audit_only IS DISTINCT FROM 'Y' AND coalesce(withdraw_cancel NOT IN ('W', 'C'), true)
    AND student_id IS NOT NULL
    AND student_id NOT IN (SELECT student_id FROM uploaded_lists
                           WHERE list_kind = 'excluded' AND student_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY loaded_ts DESC) = 1)
SELECT academic_career, degree_level, count(*) AS headcount FROM r GROUP BY ALL
"""

MAJOR_MIGRATION_MATRIX_SQL = """
WITH side AS (
  SELECT term_code, student_id, primary_program FROM term_enrollments
  WHERE snapshot = 'CENSUS' AND term_code IN (1238, 1248) AND student_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY term_code, student_id ORDER BY loaded_ts DESC) = 1),
pairs AS (SELECT f.primary_program AS from_program, t.primary_program AS to_program
          FROM side f JOIN side t ON f.student_id = t.student_id AND f.term_code = 1238 AND t.term_code = 1248),
progs AS (SELECT from_program AS p FROM pairs UNION SELECT to_program FROM pairs)
SELECT a.p AS from_program, b.p AS to_program,
       (SELECT count(*) FROM pairs WHERE from_program IS NOT DISTINCT FROM a.p
                                     AND to_program IS NOT DISTINCT FROM b.p) AS students
FROM progs a, progs b
"""

FALL_RETENTION_RATES_SQL = """
WITH c AS (SELECT * FROM term_enrollments WHERE snapshot = 'CENSUS' AND student_id IS NOT NULL),
cohort AS (SELECT DISTINCT term_code AS entry_term, student_id FROM c
           WHERE term_code % 10 = 8 AND term_code <= 1238 AND academic_career = 'UGRD'
             AND new_return_status = 'New'),
back AS (SELECT DISTINCT term_code - 10 AS entry_term, student_id FROM c
         WHERE term_code % 10 = 8 AND coalesce(withdraw_cancel NOT IN ('W', 'C'), true))
SELECT entry_term, count(*) AS cohort, count(b.student_id) AS retained,
       count(b.student_id) / count(*) AS rate
FROM cohort LEFT JOIN back b USING (entry_term, student_id) GROUP BY entry_term
"""

INTERNATIONAL_BY_COUNTRY_SQL = f"""
WITH s AS (
  SELECT student_id, replace(replace({_sql.strip('citizenship_country')}, '’', ''''), '‘', '''') AS c
  FROM students WHERE race_ethnicity = 'Nonresident Alien')
SELECT e.term_code,
       CASE WHEN c IN ('Korea, Republic of', 'South Korea', 'Republic of Korea') THEN 'South Korea'
            WHEN c = 'Viet Nam' THEN 'Vietnam' ELSE c END AS country,
       count(DISTINCT e.student_id) AS students
FROM term_enrollments e JOIN s USING (student_id)
WHERE e.snapshot = 'CENSUS' GROUP BY ALL
"""

COLUMN_FREQUENCY_SQL = """
WITH ids AS (SELECT DISTINCT student_id FROM term_enrollments
             WHERE snapshot = 'CENSUS' AND term_code = 1248 AND student_id IS NOT NULL),
p AS (SELECT s.race_ethnicity FROM ids LEFT JOIN students s USING (student_id))
SELECT race_ethnicity, count(*) AS n,
       round_even(CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM p) * 100, 0) / 100 AS percent
FROM p GROUP BY race_ethnicity
"""

ANNUAL_DEGREE_SEEKING_HEADCOUNT_SQL = f"""
WITH latest AS (SELECT * FROM term_enrollments WHERE snapshot = 'CENSUS'
                QUALIFY row_number() OVER (PARTITION BY student_id, term_code ORDER BY loaded_ts DESC) = 1),
r AS (SELECT student_id, academic_career, CASE {_FIRST_GROUP} END AS g,
             2000 + (term_code // 10) % 100 - CASE WHEN term_code % 10 = 8 THEN 0 ELSE 1 END AS y
      FROM latest WHERE units_taken > 0 AND audit_only = 'N' AND withdraw_cancel IS DISTINCT FROM 'C')
SELECT y || '-' || (y + 1) AS academic_year, CASE WHEN academic_career = 'UGRD' THEN 'UGRD' ELSE 'GRAD' END AS academic_career,
       count(DISTINCT student_id) AS headcount
FROM r
WHERE g.level IN {DEGREE_SEEKING_LEVELS} AND NOT (g.level = 'CERT' AND coalesce(g.cip IN {UNCOUNTED_CERTIFICATES}, false))
  AND student_id NOT IN (SELECT student_id FROM uploaded_lists WHERE list_kind = 'excluded' AND student_id IS NOT NULL)
GROUP BY 1, 2
"""
