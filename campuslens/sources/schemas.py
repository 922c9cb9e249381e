"""Declared schemas of the delivered tables, enforced when files are read."""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

_PROGRAM_GROUPS = ("maj", "crt", "cos", "sp", "min", "mj2")
S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TERM_ENROLLMENTS = _struct(
    ("student_id", L), ("term_code", I), ("term_desc", S), ("snapshot", S), ("academic_career", S),
    ("primary_program", S), ("primary_degree_level", S), ("full_part", S), ("new_return_status", S),
    ("form_of_study", S), ("units_taken", D), ("withdraw_cancel", S), ("audit_only", S),
    ("expected_grad_term", S), ("student_group_year", S),
    *[(f"{g}_{f}", S) for g in _PROGRAM_GROUPS for f in ("desc", "level", "degree", "cip")],
    ("loaded_ts", T))

APPLICATIONS = _struct(
    ("export_row", L), ("application_id", L), ("student_id", L), ("application_term", I),
    ("applicant_type", S), ("degree_level", S), ("program_code", S), ("subject_area_interest", S),
    ("test_id", S), ("test_component", S), ("score", S), ("class_rank", S), ("percentile_rank", S),
    ("offered_waitlist_flag", S), ("offer_flag", I), ("enrollment_flag", S), ("merit_scholar_flag", S),
    ("honors_scholar_flag", S), ("gender", S), ("race_ethnicity", S), ("citizenship_country", S),
    ("submitted_ts", T))

ERROR_ROWS = _struct(
    ("error_row_id", L), ("download_tag", S), ("downloaded_ts", T), ("err_code", S), ("socsec1", S),
    ("state_id", S), ("fakeyint", L), ("field_values", ArrayType(_struct(("name", S), ("value", S)))),
    ("comments", S), ("assigned_to", S))

ENROLLMENT_KEY = ("student_id", "term_code", "snapshot")
