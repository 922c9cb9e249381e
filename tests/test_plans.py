"""Plan-shape checks: the properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from campuslens.operators.upsert import latest_rows
from campuslens.plans import class_sizes, enrollment, errors, people, survey
from campuslens.sources.schemas import ENROLLMENT_KEY
from campuslens.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivorship_limits_each_key_before_the_shuffle(spark, sf001):
    plan = plan_of(enrollment.latest_term_record_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_core_reports_run_without_python(spark, sf001):
    for job in (class_sizes.class_size_transition_matrix_job, enrollment.unduplicated_headcount_job,
                people.column_profile_job, errors.error_change_counts_job, survey.graduate_survey_answers_job):
        plan = plan_of(job(spark, sf001))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, job.__name__


def test_pruned_scans_and_pushed_filters(spark, sf001):
    df = class_sizes.class_size_transition_matrix_job(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<term_code:int,class_title:string,class_size_band:string>" in formatted
    assert "In(term_code, [1238,1248])" in formatted


def test_questionnaire_scans_do_not_grow_with_questions(spark, sf001):
    t = Tables(spark, sf001)
    qs = t.survey_questions
    more = qs.unionByName(qs.withColumn("question_id", F.col("question_id") + 10**9))

    def scans(questions):
        df = survey.graduate_survey_answers(questions, t.term_enrollments, t.degrees_conferred, t.applications,
                                            t.students)
        lines = [ln for ln in plan_of(df).splitlines() if "FileScan parquet" in ln]
        return sum(1 for ln in lines for name in ("term_enrollments", "degrees_conferred", "applications", "students")
                   if f"/{name}.parquet" in ln)

    assert scans(more) == scans(qs) > 0


def test_wide_rows_are_dealt_out_before_they_are_compared(spark, sf0001):
    """A scan task passes its rows on; held there, a well compressed file would take all memory of a task."""
    rows = Tables(spark, sf0001).term_enrollments
    for df in (enrollment.distinct_enrollment_rows(rows), enrollment.first_present_program(rows), latest_rows(rows, ENROLLMENT_KEY)):
        plan = plan_of(df)
        assert plan.count("Exchange") == 1
        assert not any(step in plan.split("Exchange")[1] for step in ("Aggregate", "Sort", "WindowGroupLimit"))
