"""Yearly state submission: route four datasets to reporting years in template column order.

Enrollment (census rows, latest delivery), completions (degrees
conferred), admissions (one row per application) and aid (ledger lines)
each get an academic-year code - fall terms open a year, spring and summer
terms close it, aid year Y is (Y-1)-Y - and are routed to the seven
reporting years.  Each dataset keeps exactly its template's columns in
template order (a missing column is an error, extras are dropped) and is
written with one folder per reporting year; completers are skipped for the
last year, whose completions are not final yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import academic_year_code, season_rank, term_year
from ..operators.dedupe import keep_first, keep_latest
from ..session import work_dir
from ..sources.sinks import write_sections
from ..sources.tables import Tables

# First reporting year (academic year 2019-20) and the number of years submitted.
FIRST_YEAR_CODE = 1920
YEARS = 7

# Column order of each dataset's submission template.
TEMPLATES = {
    "enrollment": ("student_id", "term_code", "academic_career", "primary_program", "primary_degree_level",
                   "full_part", "new_return_status", "units_taken"),
    "completions": ("student_id", "completion_term", "degree_level", "degree_code", "cip_code", "major_desc",
                    "school"),
    "admissions": ("student_id", "application_id", "application_term", "applicant_type", "degree_level",
                   "program_code", "offer_flag", "enrollment_flag", "gender", "race_ethnicity"),
    "aid": ("student_id", "aid_year", "item_type", "amount", "disbursed"),
}
SKIP_LAST_YEAR = ("completions",)


def reporting_years(first: int = FIRST_YEAR_CODE, years: int = YEARS) -> list[str]:
    """Academic-year codes, e.g. 1920, 2021, ..., 2526."""
    start = first // 100
    return [f"{(start + i) % 100:02d}{(start + i + 1) % 100:02d}" for i in range(years)]


def term_academic_year(desc: str | Column) -> Column:
    """'2019 Fall' -> '1920'; '2020 Spring' and '2020 Summer' -> '1920'."""
    y = term_year(desc)
    end = F.when(season_rank(desc) == 3, y + 1).otherwise(y)
    return academic_year_code(end)


def term_code_desc(code: str | Column) -> Column:
    """Term description of a code: 1248 -> '2024 Fall'."""
    c = F.col(code) if isinstance(code, str) else code
    year = (F.lit(2000) + (c / 10).cast("int") % 100).cast("string")
    season = F.when(c % 10 == 2, "Spring").when(c % 10 == 6, "Summer").when(c % 10 == 8, "Fall")
    return F.concat(year, F.lit(" "), season)


def conform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly ``columns`` in order; raises when one is missing (names compared exactly)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"template columns missing from the data: {missing}")
    return df.select(*columns)


def submission_datasets(term_enrollments: DataFrame, degrees_conferred: DataFrame,
                        applications: DataFrame, aid_awards: DataFrame) -> dict[str, DataFrame]:
    """Each dataset with a ``reporting_year`` column, before conforming."""
    census = keep_latest(term_enrollments.filter((F.col("snapshot") == "CENSUS") & F.col("student_id").isNotNull()),
                         ["student_id", "term_code"], ["loaded_ts"])
    enrollment = census.withColumn("reporting_year", term_academic_year("term_desc"))
    completions = degrees_conferred.withColumn("reporting_year", term_academic_year("completion_term_desc"))
    apps = keep_first(applications, ["application_id"], [F.col("export_row").asc()])
    admissions = apps.withColumn("reporting_year", term_academic_year(term_code_desc("application_term")))
    aid = (aid_awards.filter(F.col("source_system") == "LEDGER").dropDuplicates(["award_line_id"])
           .withColumn("reporting_year", academic_year_code("aid_year")))
    return {"enrollment": enrollment, "completions": completions, "admissions": admissions, "aid": aid}


def yearly_submission(term_enrollments: DataFrame, degrees_conferred: DataFrame, applications: DataFrame,
                      aid_awards: DataFrame, out_dir: str, first_year: int = FIRST_YEAR_CODE,
                      years: int = YEARS) -> DataFrame:
    """Write each dataset by reporting year; return the routed records as (dataset, year, record)."""
    spark = term_enrollments.sparkSession
    codes = reporting_years(first_year, years)
    routed = []
    for name, df in submission_datasets(term_enrollments, degrees_conferred, applications, aid_awards).items():
        keep = codes[:-1] if name in SKIP_LAST_YEAR else codes
        rows = conform(df, TEMPLATES[name] + ("reporting_year",)).filter(F.col("reporting_year").isin(*keep))
        path = f"{out_dir}/{name}"
        write_sections(rows, path, ["reporting_year"])
        landed = spark.read.schema(rows.schema).parquet(path)
        record = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
                           for c in TEMPLATES[name]])
        routed.append(landed.select(F.lit(name).alias("dataset"), "reporting_year", record.alias("record")))
    out = routed[0]
    for r in routed[1:]:
        out = out.unionByName(r)
    return out


def yearly_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return yearly_submission(t.term_enrollments, t.degrees_conferred, t.applications, t.aid_awards,
                             work_dir(spark, "yearly_submission"))
