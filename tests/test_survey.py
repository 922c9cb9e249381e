"""Questionnaire answers for a handful of made-up students, with counts worked out by hand."""

import pytest

from campuslens.plans.survey import answer_questions, graduate_survey_answers_job

# dataset, student, status, level, load, gender, race, country, offer
PEOPLE = [
    ("enrollment", 1, "New", "MAST", "Full-Time", "F", "Asian", "United States", None),
    ("enrollment", 2, "New", "DOCT", "Part-Time", "M", "Nonresident Alien", "Korea, Republic of", None),
    ("enrollment", 3, "Returning", "MAST", "Part-Time", "X", "Hispanic or Latino", "United States", None),
    ("enrollment", 4, "Returning", "CERT", "Full-Time", "F", "Nonresident Alien", "Japan", None),
    ("enrollment", 5, None, None, None, None, None, None, None),
    ("degrees", 1, None, "MAST", None, "F", "Asian", "United States", None),
    ("degrees", 1, None, "DOCT", None, "F", "Asian", "United States", None),
    ("degrees", 6, None, "CERT", None, "M", "Race and Ethnicity Unknown", "Vietnam", None),
    ("admissions", 7, None, "DOCT", None, "M", "White", "United States", 1),
    ("admissions", 8, None, "DOCT", None, "M", "White", "United States", 0),
]

QUESTIONS = [
    ("Enrollment, total master’s students, total", 2, "ok"),
    ("Enrollment, first–time full-time master's students, Asian women", 1, "ok"),
    ("Enrollment, total full-time and part-time master's and doctoral students, total", 3, "ok"),
    ("Enrollment, total master's and other students, Hispanic/Latino another gender", 1, "ok"),
    ("Enrollment, total master's and other students, U.S. citizens and permanent residents total", 2, "ok"),
    ("Enrollment, first-time, Republic of Korea, doctoral men", 1, "ok"),
    ("Enrollment, total, South Korea, certificate women (see instructions: count once)", 0, "ok"),
    ("Enrollment, total, Atlantis, certificate women", None, "unmatched"),
    ("Enrollment, total, Countries not listed, certificate total", 1, "ok"),
    ("Enrollment, total, Total international students, certificate total", 1, "ok"),
    ("Enrollment, total doctoral students who are veterans, total", None, "untracked"),
    ("Enrollment total total", 5, "ok"),
    ("Degrees conferred master's and doctoral students, total", 1, "ok"),
    ("Certificates awarded, Viet Nam, certificate men", 1, "ok"),
    ("Degrees conferred certificate students, Race/ethnicity unknown men", 1, "ok"),
    ("Admission offers doctoral students, White men", 1, "ok"),
    ("Applications not accepted doctoral students, men", 1, "ok"),
    ("Applications received doctoral students, total", 2, "ok"),
    ("How satisfied are you?", None, "unmatched"),
    (None, None, "unmatched"),
]


def test_answers_by_hand(spark):
    people = spark.createDataFrame(PEOPLE, "dataset string, student_id long, status string, level string, load string, "
                                           "gender string, race_ethnicity string, country string, offer_flag int")
    form = spark.createDataFrame([(i, "A", q) for i, (q, _, _) in enumerate(QUESTIONS)],
                                 "question_id long, section string, question string")
    found = {r.question_id: (r.question, r.value, r.status) for r in answer_questions(form, people).collect()}
    assert [found[i] for i in range(len(QUESTIONS))] == QUESTIONS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_row_of_the_form_is_answered(spark, data_dirs, scale):
    answers = graduate_survey_answers_job(spark, data_dirs[scale]).collect()
    assert len(answers) == spark.read.parquet(f"{data_dirs[scale]}/survey_questions.parquet").count()
    assert all((r.value is not None) == (r.status == "ok") for r in answers)
    assert sum(r.status == "ok" for r in answers) > len(answers) / 2
