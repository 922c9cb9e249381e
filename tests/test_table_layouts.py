"""Streams read a whole table, whether it is one file or a folder of part files."""

from campuslens.plans import degrees
from campuslens.streaming import counts, current_enrollment
from tests.oracle import rows_of


def test_streams_read_every_part_file(spark, sf0001, tmp_path):
    for table, job in (("applications", counts.stream_applicant_counts_job),
                       ("error_rows", counts.stream_error_counts_job),
                       ("term_enrollments", current_enrollment.stream_current_enrollment_job)):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
        parts, whole = job(spark, str(tmp_path)), job(spark, sf0001)
        assert whole.count() > 0
        assert sorted(map(repr, rows_of(parts))) == sorted(map(repr, rows_of(whole)))


def test_students_of_unknown_race_are_no_minority(spark):
    awards = spark.createDataFrame([(1, 1, "BACH", "2024 Spring", 4.0), (2, 2, "BACH", "2024 Spring", 4.0)],
                                   "award_id long, student_id long, degree_level string, completion_term_desc string, "
                                   "time_to_degree_years double")
    terms = spark.createDataFrame([], "student_id long, snapshot string, primary_degree_level string, term_desc string, "
                                      "new_return_status string")
    students = spark.createDataFrame([(1, "F", "Race and Ethnicity Unknown", "Y", "N"), (2, "M", "Asian", "N", "Y")],
                                     "student_id long, gender string, race_ethnicity string, first_generation string, "
                                     "low_income string")
    found = {r.metric: r.value for r in degrees.program_review_metrics(terms, awards, students).collect()}
    assert found["minority"] == 1 and found["first generation"] == 1 and found["low income"] == 1
