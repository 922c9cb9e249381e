"""Degrees conferred: award counts, time to degree and programme-review metrics.

Medians and quantiles use Spark's percentile aggregates, whose buffers hold a
count per distinct value; years to degree take few distinct values, so the
buffers stay small however many awards a group has, and they merge on the
map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..functions.terms import term_year
from ..sources.tables import Tables

# Years after entry by which a cohort's graduates are counted.
COHORT_YEARS = (4, 5, 6)
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Races that do not count as minority in programme-review demographics.
NON_MINORITY = ("White", "Nonresident Alien", "Race and Ethnicity Unknown")
# Count metrics of the programme review, in output order.
REVIEW_METRICS = ("count", "female", "international", "minority", "first generation", "transfer", "low income")


def cohort_graduation_rates(term_enrollments: DataFrame, degrees_conferred: DataFrame) -> DataFrame:
    """New undergraduates of each fall, and how many earned a bachelor's degree within 4, 5 and 6 years.

    A count is null until the spring before its last fall appears among the awards.
    """
    cohort = (term_enrollments
              .filter((F.col("snapshot") == "CENSUS") & (F.col("academic_career") == "UGRD")
                      & (F.col("new_return_status") == "New") & (F.col("term_code") % 10 == 8))
              .select(F.col("term_code").alias("entry_term"), "student_id").distinct())
    degrees = degrees_conferred.filter(F.col("degree_level_num") == 1).select("student_id", "completion_term").distinct()
    in_time = F.when(F.col("completion_term") >= F.col("entry_term"), F.col("completion_term"))
    students = cohort.join(degrees, "student_id", "left").groupBy("entry_term", "student_id").agg(F.min(in_time).alias("done"))
    last = degrees_conferred.agg(F.max("completion_term")).first()[0]
    entry, counts = F.col("entry_term"), {n: F.col(f"graduated_{n}") for n in COHORT_YEARS}
    judged = lambda n: F.lit(last) >= entry + 10 * n - 6
    return (students.groupBy("entry_term")
            .agg(F.count("*").alias("cohort"), *[F.count_if(F.col("done") < entry + 10 * n).alias(f"graduated_{n}") for n in counts])
            .select("entry_term", "cohort", *[F.when(judged(n), c).alias(f"graduated_{n}") for n, c in counts.items()],
                    *[F.when(judged(n), c / F.col("cohort")).alias(f"rate_{n}") for n, c in counts.items()]))


def awards_by_cip_year(degrees_conferred: DataFrame) -> DataFrame:
    """Awards and distinct students per CIP code, degree level and completion year (nulls as values)."""
    return (degrees_conferred.withColumn("year", term_year("completion_term_desc"))
            .groupBy("cip_code", "degree_level", "year")
            .agg(F.count(F.lit(1)).alias("awards"), F.count_distinct("student_id").alias("students")))


def time_to_degree_median(degrees_conferred: DataFrame) -> DataFrame:
    """Exact mean and median years to degree per degree level and school."""
    timed = degrees_conferred.filter(F.col("time_to_degree_years").isNotNull())
    return timed.groupBy("degree_level", "school").agg(
        F.count(F.lit(1)).alias("awards"), F.avg("time_to_degree_years").alias("avg_years"),
        F.median("time_to_degree_years").alias("median_years"))


def approx_time_to_degree_quantiles(degrees_conferred: DataFrame, quantiles=QUANTILES,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of years to degree per level; values are actual observations.

    ``percentile_approx`` with accuracy 10,000 keeps rank error within 0.01% of
    the group size, well inside a 1% tolerance.
    """
    timed = degrees_conferred.filter(F.col("time_to_degree_years").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = timed.groupBy("degree_level").agg(
        F.percentile_approx("time_to_degree_years", [float(q) for q in quantiles], accuracy).alias("v"),
        F.count(F.lit(1)).alias("awards"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("v").alias("years"))
    return agg.select("degree_level", F.explode(pairs).alias("p"), "awards").select(
        "degree_level", F.col("p.q").alias("q"), F.col("p.years").alias("years"), "awards")


def _review_counts(people: DataFrame, students: DataFrame, population: str, has_transfer: bool) -> DataFrame:
    demo = students.select("student_id", "gender", "race_ethnicity", "first_generation", "low_income")
    p = people.join(demo, "student_id", "left")
    race = F.col("race_ethnicity")
    counts = p.groupBy("degree_level", "term").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("gender") == "F").alias("female"),
        F.count_if(race == "Nonresident Alien").alias("international"),
        F.count_if(race.isNotNull() & ~race.isin(*NON_MINORITY)).alias("minority"),
        F.count_if(F.col("first_generation") == "Y").alias("first generation"),
        (F.count_if(F.col("transfer")) if has_transfer else F.lit(None).cast("bigint")).alias("transfer"),
        F.count_if(F.col("low_income") == "Y").alias("low income"))
    stacked = F.stack(F.lit(len(REVIEW_METRICS)),
                      *[x for m in REVIEW_METRICS for x in (F.lit(m), F.col(m).cast("double"))])
    return counts.select(F.lit(population).alias("population"), "degree_level", "term",
                         stacked.alias("metric", "value"))


def program_review_metrics(term_enrollments: DataFrame, degrees_conferred: DataFrame,
                           students: DataFrame, time_level: str = "DOCT") -> DataFrame:
    """Headcount and demographic counts per population, level and term, plus doctoral time to degree."""
    enrolled = (term_enrollments.filter(F.col("snapshot") == "CENSUS")
                .select("student_id", F.col("primary_degree_level").alias("degree_level"),
                        F.col("term_desc").alias("term"),
                        (F.col("new_return_status") == "Transfer").alias("t"))
                .dropna(subset=["student_id", "degree_level", "term"])
                .groupBy("student_id", "degree_level", "term")
                .agg(F.coalesce(F.max("t"), F.lit(False)).alias("transfer")))
    awarded = (degrees_conferred.select("student_id", "degree_level", F.col("completion_term_desc").alias("term"))
               .dropna().distinct())
    # every recipient group of the timed level gets both time metrics; 0 when no award has a time
    timed = (degrees_conferred.filter((F.col("degree_level") == time_level) & F.col("student_id").isNotNull()
                                      & F.col("completion_term_desc").isNotNull())
             .groupBy("degree_level", F.col("completion_term_desc").alias("term"))
             .agg(F.coalesce(F.avg("time_to_degree_years"), F.lit(0.0)).alias("avg_time_to_degree"),
                  F.coalesce(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY time_to_degree_years)"),
                             F.lit(0.0)).alias("median_time_to_degree")))
    times = timed.select(F.lit("degree recipients").alias("population"), "degree_level", "term",
                         F.stack(F.lit(2), F.lit("avg_time_to_degree"), F.col("avg_time_to_degree"),
                                 F.lit("median_time_to_degree"), F.col("median_time_to_degree"))
                         .alias("metric", "value"))
    out = (_review_counts(enrolled, students, "enrollment", True)
           .unionByName(_review_counts(awarded, students, "degree recipients", False))
           .unionByName(times))
    return out.withColumn("value", round_half_even("value", 2))


def cohort_graduation_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohort_graduation_rates(t.term_enrollments, t.degrees_conferred)


def awards_by_cip_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return awards_by_cip_year(Tables(spark, data_dir).degrees_conferred)


def time_to_degree_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_degree_median(Tables(spark, data_dir).degrees_conferred)


def approx_time_to_degree_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_time_to_degree_quantiles(Tables(spark, data_dir).degrees_conferred)


def program_review_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return program_review_metrics(t.term_enrollments, t.degrees_conferred, t.students)


# Expected-result SQL (DuckDB) for the reports above, used by the tests.
AWARDS_BY_CIP_YEAR_SQL = """
SELECT cip_code, degree_level,
       CASE WHEN regexp_matches(substr(completion_term_desc, 1, 4), '^[0-9]{4}$')
            THEN CAST(substr(completion_term_desc, 1, 4) AS INTEGER) END AS year,
       count(*) AS awards, count(DISTINCT student_id) AS students
FROM degrees_conferred GROUP BY ALL
"""

TIME_TO_DEGREE_MEDIAN_SQL = """
SELECT degree_level, school, count(*) AS awards, avg(time_to_degree_years) AS avg_years,
       quantile_cont(time_to_degree_years, 0.5) AS median_years
FROM degrees_conferred WHERE time_to_degree_years IS NOT NULL GROUP BY ALL
"""

PROGRAM_REVIEW_METRICS_SQL = """
WITH e AS (SELECT student_id, primary_degree_level AS degree_level, term_desc AS term,
                  bool_or(new_return_status = 'Transfer') AS transfer
           FROM term_enrollments WHERE snapshot = 'CENSUS' AND student_id IS NOT NULL
             AND primary_degree_level IS NOT NULL AND term_desc IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT DISTINCT student_id, degree_level, completion_term_desc AS term, NULL::BOOLEAN AS transfer
      FROM degrees_conferred WHERE student_id IS NOT NULL AND degree_level IS NOT NULL
        AND completion_term_desc IS NOT NULL),
p AS (SELECT 'enrollment' AS population, * FROM e UNION ALL SELECT 'degree recipients', * FROM d),
c AS (SELECT population, degree_level, term,
        CAST(count(*) AS DOUBLE) AS "count",
        CAST(count(*) FILTER (WHERE s.gender = 'F') AS DOUBLE) AS female,
        CAST(count(*) FILTER (WHERE s.race_ethnicity = 'Nonresident Alien') AS DOUBLE) AS international,
        CAST(count(*) FILTER (WHERE s.race_ethnicity NOT IN ('White', 'Nonresident Alien', 'Race and Ethnicity Unknown')) AS DOUBLE) AS minority,
        CAST(count(*) FILTER (WHERE s.first_generation = 'Y') AS DOUBLE) AS "first generation",
        CASE WHEN population = 'enrollment' THEN CAST(count(*) FILTER (WHERE transfer) AS DOUBLE) END AS transfer,
        CAST(count(*) FILTER (WHERE s.low_income = 'Y') AS DOUBLE) AS "low income"
      FROM p LEFT JOIN students s USING (student_id) GROUP BY 1, 2, 3),
t AS (SELECT 'degree recipients' AS population, degree_level, completion_term_desc AS term,
             coalesce(avg(time_to_degree_years), 0) AS avg_time_to_degree,
             coalesce(quantile_disc(time_to_degree_years, 0.5), 0) AS median_time_to_degree
      FROM degrees_conferred WHERE degree_level = 'DOCT' AND student_id IS NOT NULL
        AND completion_term_desc IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR metric IN ("count", female, international, minority,
        "first generation", transfer, "low income"))
      UNION ALL
      SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_time_to_degree, median_time_to_degree)))
SELECT population, degree_level, term, metric, round_even(value * 100, 0) / 100 AS value FROM l
"""

COHORT_GRADUATION_RATES_SQL = """
WITH c AS (SELECT DISTINCT term_code AS entry_term, student_id FROM term_enrollments
           WHERE snapshot = 'CENSUS' AND academic_career = 'UGRD' AND new_return_status = 'New' AND term_code % 10 = 8),
g AS (SELECT entry_term, c.student_id, min(completion_term) AS done
      FROM c LEFT JOIN degrees_conferred d ON d.student_id = c.student_id AND degree_level_num = 1 AND completion_term >= entry_term
      GROUP BY ALL),
n AS (SELECT entry_term, count(*) AS cohort, (SELECT max(completion_term) FROM degrees_conferred) - entry_term AS seen,
             count(*) FILTER (WHERE done < entry_term + 40) AS g4, count(*) FILTER (WHERE done < entry_term + 50) AS g5,
             count(*) FILTER (WHERE done < entry_term + 60) AS g6 FROM g GROUP BY entry_term)
SELECT entry_term, cohort, CASE WHEN seen >= 34 THEN g4 END AS graduated_4, CASE WHEN seen >= 44 THEN g5 END AS graduated_5,
       CASE WHEN seen >= 54 THEN g6 END AS graduated_6, graduated_4 / cohort AS rate_4, graduated_5 / cohort AS rate_5,
       graduated_6 / cohort AS rate_6
FROM n
"""
