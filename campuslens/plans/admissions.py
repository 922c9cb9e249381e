"""Admissions export reports.

The export has one row per application x interest x test component, with
exact repeated rows (same ``export_row``).  Scores are text: numbers, '-',
blanks, 'n/a' and padded values occur, so a score counts only when its
stripped text is a whole number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.categories import DEGREE_PRIORITY
from ..functions.numeric import whole_number
from ..functions.terms import term_ordinal
from ..functions.text import blank_to_null, recode, strip_text
from ..operators.dedupe import keep_by_priority, keep_first
from ..operators.reshape import pivot_mean, spread_repeats
from ..session import work_dir
from ..sources.sinks import read_back, write_table
from ..sources.tables import Tables
from . import _sql

# Test components renamed to their current names when scores are compared.
COMPONENT_RENAMES = {"VERB": "ERWS", "MATH": "MTSS"}

# (test_id, test_component) pairs reported in the applicant profile, with their column names.
PROFILE_SCORES = (
    ("SAT I", "ERWS", "sat_erws"), ("SAT I", "MTSS", "sat_mtss"), ("SAT I", "COMP", "sat_comp"),
    ("ACT", "COMP", "act_comp"), ("ACT", "READ", "act_read"), ("ACT", "ENGL", "act_engl"),
    ("ACT", "MATH", "act_math"),
)


def export_rows(applications: DataFrame) -> DataFrame:
    """One row per export row: rows sharing an ``export_row`` are copies."""
    return applications.dropDuplicates(["export_row"])


def admission_survivor(applications: DataFrame) -> DataFrame:
    """One record per student: enrolled first, then highest degree level, then offered."""
    rows = applications.filter(F.col("student_id").isNotNull()).select(
        "student_id", "application_id", "enrollment_flag", "degree_level", "offer_flag", "export_row")
    return keep_by_priority(rows, ["student_id"], [
        ("enrollment_flag", ("Y", "N"), True),
        ("degree_level", DEGREE_PRIORITY),
        ("offer_flag", (1, 0)),
    ], tie_break=[F.col("export_row").asc()])


def interest_occurrence(applications: DataFrame) -> DataFrame:
    """Each application's distinct interests numbered by first appearance (null is numbered too)."""
    firsts = (applications.select("application_id", strip_text("subject_area_interest")
                                  .alias("subject_area_interest"), "export_row")
              .groupBy("application_id", "subject_area_interest").agg(F.min("export_row").alias("first_row")))
    w = Window.partitionBy("application_id").orderBy("first_row")
    return firsts.select("application_id", "subject_area_interest",
                         F.row_number().over(w).cast("int").alias("occurrence"))


def applicant_interest_columns(applications: DataFrame) -> DataFrame:
    """One row per application with its distinct interests, in order of first appearance, in numbered columns.

    Applications without any interest have a row too.
    """
    people = applications.groupBy("application_id").agg(F.max("student_id").alias("student_id"),
                                                        F.max("application_term").alias("application_term"))
    interests = (applications.select("application_id", blank_to_null(strip_text("subject_area_interest")).alias("interest"), "export_row")
                 .filter("interest is not null").groupBy("application_id", "interest").agg(F.min("export_row").alias("first_row")))
    wide = spread_repeats(interests, ["application_id"], "interest", [F.col("first_row"), F.col("interest")])
    return people.join(wide, "application_id", "left")


def first_year_test_profile(applications: DataFrame) -> DataFrame:
    """Entering first-years per fall: how many submitted each admission test, and the quartiles of their best scores."""
    entering = applications.filter((F.col("applicant_type") == "First-Year") & (F.col("enrollment_flag") == "Y")
                                   & (F.col("application_term") % 10 == 8) & F.col("student_id").isNotNull())
    first_years = entering.groupBy("application_term").agg(F.count_distinct("student_id").alias("first_years"))
    text = strip_text("score")
    test = ["application_term", "test_id", "test_component"]
    best = (entering.filter(F.col("test_id").isin("SAT I", "ACT") & text.rlike("^[0-9]{1,4}$"))
            .groupBy(*test, "student_id").agg(F.max(text.cast("int")).alias("score")))
    # Scores have at most four digits, so counts per score are small however many students there are.
    per_score = best.groupBy(*test, "score").agg(F.count("*").alias("students"))
    group = Window.partitionBy(*test)
    ranked = (per_score.withColumn("up_to", F.sum("students").over(group.orderBy("score")))
              .withColumn("submitted", F.sum("students").over(group)))
    quartile = lambda p: F.min(F.when(F.col("up_to") * 100 >= F.col("submitted") * p, F.col("score"))).alias(f"p{p}")
    return (ranked.groupBy(*test).agg(F.sum("students").alias("submitted"), quartile(25), quartile(50), quartile(75))
            .join(first_years, "application_term")
            .select(*test, "first_years", "submitted", (F.col("submitted") / F.col("first_years")).alias("share"), "p25", "p50", "p75"))


def clean_admissions_export(applications: DataFrame) -> DataFrame:
    """Distinct export rows with a parsed score and a status: ok, missing or invalid."""
    s = strip_text("score")
    value = whole_number("score")
    status = (F.when(F.col("score").isNull() | (s == "") | (s == "-"), "missing")
              .when(value.isNotNull(), "ok").otherwise("invalid"))
    return export_rows(applications).select(
        "export_row", "application_id", "student_id", "test_id", "test_component",
        value.alias("score_value"), status.alias("score_status"))


def ingest_admissions_export(applications: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned export and, separately, the rows whose score is invalid."""
    clean = clean_admissions_export(applications)
    write_table(clean, f"{out_dir}/admissions_clean")
    bad = (export_rows(applications).join(
        clean.filter(F.col("score_status") == "invalid").select("export_row"), "export_row", "left_semi")
        .withColumn("reason", F.lit("score is not a whole number")))
    write_table(bad, f"{out_dir}/admissions_quarantine")
    return read_back(clean, f"{out_dir}/admissions_clean")


def applicant_profile(applications: DataFrame) -> DataFrame:
    """One wide row per applicant: ordered interests, mean scores per test, scholar flags."""
    rows = export_rows(applications).filter(F.col("student_id").isNotNull())
    interest = strip_text("subject_area_interest")
    ordered = F.array_distinct(F.transform(
        F.array_sort(F.collect_list(F.when(interest.isNotNull(), F.struct(
            F.col("export_row").alias("r"), interest.alias("i"))))),
        lambda x: x["i"]))
    score = whole_number("score")
    means = [F.avg(F.when((F.col("test_id") == t) & (F.col("test_component") == c), score)).alias(name)
             for t, c, name in PROFILE_SCORES]

    def flag(c: str):
        return (F.when(F.max(F.col(c) == "Y"), F.lit(True))
                .when(F.max(F.col(c) == "N"), F.lit(False)))

    return rows.groupBy("student_id").agg(
        ordered.alias("interests"), *means,
        flag("merit_scholar_flag").alias("merit_scholar"), flag("honors_scholar_flag").alias("honors_scholar"),
        F.count_distinct("application_id").alias("applications"))


def scores_by_major(degrees_conferred: DataFrame, applications: DataFrame) -> DataFrame:
    """Mean whole-number test score per graduate major and (renamed) component."""
    return (major_scores(degrees_conferred, applications)
            .groupBy("major", "test_component")
            .agg(F.avg("score").alias("mean_score"), F.count_distinct("student_id").alias("n_students")))


# Test components reported as columns of the wide score table, after renaming.
SCORE_COMPONENTS = ("ERWS", "MTSS", "COMP", "READ", "ENGL", "QUAN")


def major_scores(degrees_conferred: DataFrame, applications: DataFrame) -> DataFrame:
    """(major, student_id, export_row, test_component, score): whole-number scores of graduates, renamed."""
    majors = (degrees_conferred.select("student_id", strip_text("major_desc").alias("major"))
              .dropna().distinct())
    scores = (export_rows(applications)
              .filter(F.col("student_id").isNotNull() & (F.col("test_component") != "-"))
              .select("student_id", "export_row",
                      recode("test_component", COMPONENT_RENAMES).alias("test_component"),
                      whole_number("score").alias("score"))
              .filter(F.col("score").isNotNull()))
    return majors.join(scores, "student_id")


def scores_pivot_by_major(degrees_conferred: DataFrame, applications: DataFrame,
                          components=SCORE_COMPONENTS) -> DataFrame:
    """Mean score per graduate major, one column per test component (null where none)."""
    return pivot_mean(major_scores(degrees_conferred, applications), ["major"], "test_component", "score",
                      list(components))


def enrolled_admits(applications: DataFrame, term_enrollments: DataFrame) -> DataFrame:
    """Enrolled admits per application term with their latest expected graduation term; no ids out."""
    admits = keep_first(applications.filter((F.col("enrollment_flag") == "Y") & F.col("student_id").isNotNull())
                        .select("student_id", "application_term", "degree_level", "program_code", "export_row"),
                        ["student_id", "application_term"], [F.col("export_row").asc()])
    kept = keep_first(term_enrollments.filter(F.col("student_id").isNotNull())
                      .select("student_id", "expected_grad_term", "primary_program", "term_code", "loaded_ts"),
                      ["student_id"], [term_ordinal("expected_grad_term").desc_nulls_last(),
                                       F.col("term_code").desc(), F.col("loaded_ts").desc()])
    return admits.join(kept, "student_id").select(
        "application_term", "degree_level", "program_code", "expected_grad_term", "primary_program")


def approx_top_interests(applications: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` most frequent interests per term by distinct applications (a top-k report).

    Counts are exact, which meets any approximation bound: distinct (term,
    interest, application) triples are de-duplicated on the map side and
    shuffled by the whole triple, so a very common interest spreads over all
    tasks; a second aggregate counts them.  Per-group HyperLogLog sketches
    would ship one large register array per term and interest instead.  The
    top-k window then runs over one row per term and interest.
    """
    interest = F.lower(strip_text("subject_area_interest"))
    counts = (applications.select("application_term", interest.alias("interest"), "application_id")
              .filter(F.col("interest").isNotNull()).distinct()
              .groupBy("application_term", "interest")
              .agg(F.count(F.lit(1)).alias("applications")))
    w = Window.partitionBy("application_term").orderBy(F.col("applications").desc(), F.col("interest").asc())
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return ranked.select("application_term", "position", "interest", "applications")


def admission_survivor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission_survivor(Tables(spark, data_dir).applications)


def interest_occurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return interest_occurrence(Tables(spark, data_dir).applications)


def ingest_admissions_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_admissions_export(Tables(spark, data_dir).applications,
                                    work_dir(spark, "ingest_admissions_export"))


def applicant_interest_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return applicant_interest_columns(Tables(spark, data_dir).applications)


def first_year_test_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_year_test_profile(Tables(spark, data_dir).applications)


def applicant_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return applicant_profile(Tables(spark, data_dir).applications)


def scores_by_major_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scores_by_major(t.degrees_conferred, t.applications)


def scores_pivot_by_major_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scores_pivot_by_major(t.degrees_conferred, t.applications)


def enrolled_admits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return enrolled_admits(t.applications, t.term_enrollments)


def approx_top_interests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_interests(Tables(spark, data_dir).applications)


# Expected-result SQL (DuckDB) for the reports above, used by the tests.
_S = _sql.strip
_WHOLE = f"CASE WHEN regexp_matches({_S('score')}, '^[0-9]+$') THEN TRY_CAST({_S('score')} AS BIGINT) END"
_DEDUP = "(SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY export_row) = 1)"

ADMISSION_SURVIVOR_SQL = """
SELECT student_id, application_id, enrollment_flag, degree_level, offer_flag, export_row
FROM applications WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY
  CASE enrollment_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 2 ELSE 3 END,
  coalesce(list_position(['DOCT', 'MAST', 'EDS', 'CERT', 'SP'], degree_level), CASE WHEN degree_level IS NULL THEN 7 ELSE 6 END),
  CASE offer_flag WHEN 1 THEN 1 WHEN 0 THEN 2 ELSE 3 END,
  export_row) = 1
"""

INTEREST_OCCURRENCE_SQL = f"""
WITH f AS (SELECT application_id, {_S('subject_area_interest')} AS subject_area_interest, min(export_row) AS r
           FROM applications GROUP BY ALL)
SELECT application_id, subject_area_interest,
       CAST(row_number() OVER (PARTITION BY application_id ORDER BY r) AS INTEGER) AS occurrence
FROM f
"""

INGEST_ADMISSIONS_EXPORT_SQL = f"""
SELECT export_row, application_id, student_id, test_id, test_component, {_WHOLE} AS score_value,
       CASE WHEN score IS NULL OR {_S('score')} IN ('', '-') THEN 'missing'
            WHEN {_WHOLE} IS NOT NULL THEN 'ok' ELSE 'invalid' END AS score_status
FROM {_DEDUP}
"""

APPLICANT_PROFILE_SQL = f"""
WITH a AS (SELECT * FROM {_DEDUP} WHERE student_id IS NOT NULL),
i AS (SELECT student_id, {_S('subject_area_interest')} AS i, min(export_row) AS r FROM a
      WHERE {_S('subject_area_interest')} IS NOT NULL GROUP BY ALL),
il AS (SELECT student_id, list(i ORDER BY r) AS interests FROM i GROUP BY 1),
s AS (SELECT student_id,
  avg({_WHOLE}) FILTER (WHERE test_id = 'SAT I' AND test_component = 'ERWS') AS sat_erws,
  avg({_WHOLE}) FILTER (WHERE test_id = 'SAT I' AND test_component = 'MTSS') AS sat_mtss,
  avg({_WHOLE}) FILTER (WHERE test_id = 'SAT I' AND test_component = 'COMP') AS sat_comp,
  avg({_WHOLE}) FILTER (WHERE test_id = 'ACT' AND test_component = 'COMP') AS act_comp,
  avg({_WHOLE}) FILTER (WHERE test_id = 'ACT' AND test_component = 'READ') AS act_read,
  avg({_WHOLE}) FILTER (WHERE test_id = 'ACT' AND test_component = 'ENGL') AS act_engl,
  avg({_WHOLE}) FILTER (WHERE test_id = 'ACT' AND test_component = 'MATH') AS act_math,
  CASE WHEN bool_or(merit_scholar_flag = 'Y') THEN true WHEN bool_or(merit_scholar_flag = 'N') THEN false END AS merit_scholar,
  CASE WHEN bool_or(honors_scholar_flag = 'Y') THEN true WHEN bool_or(honors_scholar_flag = 'N') THEN false END AS honors_scholar,
  count(DISTINCT application_id) AS applications
  FROM a GROUP BY student_id)
SELECT s.student_id, coalesce(il.interests, []) AS interests, sat_erws, sat_mtss, sat_comp, act_comp, act_read,
       act_engl, act_math, merit_scholar, honors_scholar, applications
FROM s LEFT JOIN il USING (student_id)
"""

SCORES_BY_MAJOR_SQL = f"""
WITH m AS (SELECT DISTINCT student_id, {_S('major_desc')} AS major FROM degrees_conferred
           WHERE student_id IS NOT NULL AND major_desc IS NOT NULL),
s AS (SELECT student_id, export_row,
             CASE test_component WHEN 'VERB' THEN 'ERWS' WHEN 'MATH' THEN 'MTSS' ELSE test_component END AS test_component,
             {_WHOLE} AS score
      FROM {_DEDUP} WHERE student_id IS NOT NULL AND test_component <> '-')
SELECT major, test_component, avg(score) AS mean_score, count(DISTINCT student_id) AS n_students
FROM m JOIN s USING (student_id) WHERE score IS NOT NULL GROUP BY ALL
"""

ENROLLED_ADMITS_SQL = """
WITH a AS (SELECT student_id, application_term, degree_level, program_code FROM applications
           WHERE enrollment_flag = 'Y' AND student_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY student_id, application_term ORDER BY export_row) = 1),
k AS (SELECT student_id, expected_grad_term, primary_program FROM term_enrollments WHERE student_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY
        CASE WHEN regexp_matches(substr(expected_grad_term, 1, 4), '^[0-9]{4}$') THEN
          CAST(substr(expected_grad_term, 1, 4) AS INTEGER) * 10 + CASE trim(substr(expected_grad_term, 6))
          WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 END END DESC NULLS LAST,
        term_code DESC, loaded_ts DESC) = 1)
SELECT a.application_term, a.degree_level, a.program_code, k.expected_grad_term, k.primary_program
FROM a JOIN k USING (student_id)
"""

SCORES_PIVOT_BY_MAJOR_SQL = f"""
WITH m AS (SELECT DISTINCT student_id, {_S('major_desc')} AS major FROM degrees_conferred
           WHERE student_id IS NOT NULL AND major_desc IS NOT NULL),
s AS (SELECT student_id,
             CASE test_component WHEN 'VERB' THEN 'ERWS' WHEN 'MATH' THEN 'MTSS' ELSE test_component END AS c,
             {_WHOLE} AS score
      FROM {_DEDUP} WHERE student_id IS NOT NULL AND test_component <> '-'),
j AS (SELECT major, c, score FROM m JOIN s USING (student_id) WHERE score IS NOT NULL)
SELECT major, avg(score) FILTER (WHERE c = 'ERWS') AS ERWS, avg(score) FILTER (WHERE c = 'MTSS') AS MTSS,
       avg(score) FILTER (WHERE c = 'COMP') AS COMP, avg(score) FILTER (WHERE c = 'READ') AS READ,
       avg(score) FILTER (WHERE c = 'ENGL') AS ENGL, avg(score) FILTER (WHERE c = 'QUAN') AS QUAN
FROM (SELECT DISTINCT major FROM m) ms LEFT JOIN j USING (major) GROUP BY major
HAVING count(j.score) > 0
"""

FIRST_YEAR_TEST_PROFILE_SQL = f"""
WITH e AS (SELECT *, {_sql.strip('score')} AS s FROM applications
           WHERE applicant_type = 'First-Year' AND enrollment_flag = 'Y' AND application_term % 10 = 8 AND student_id IS NOT NULL),
n AS (SELECT application_term, count(DISTINCT student_id) AS first_years FROM e GROUP BY 1),
b AS (SELECT application_term, test_id, test_component, student_id, max(CAST(s AS INTEGER)) AS score FROM e
      WHERE test_id IN ('SAT I', 'ACT') AND regexp_full_match(s, '[0-9]{{1,4}}') GROUP BY ALL)
SELECT application_term, test_id, test_component, first_years, count(*) AS submitted, count(*) / first_years AS share,
       quantile_disc(score, 0.25) AS p25, quantile_disc(score, 0.5) AS p50, quantile_disc(score, 0.75) AS p75
FROM b JOIN n USING (application_term) GROUP BY application_term, test_id, test_component, first_years
"""
