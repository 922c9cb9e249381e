import duckdb

from campuslens.plans import enrollment as en
from tests.oracle import rows_of


def test_approx_distinct_within_two_percent(spark, sf001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(en.approx_distinct_students_by_term_job(spark, sf001))}
    exact = duckdb.sql(f"""SELECT term_code, snapshot, count(DISTINCT student_id), count(*)
                           FROM '{sf001}/term_enrollments.parquet' GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    within = sum(abs(got[(t, s)][0] - d) <= 0.02 * d for t, s, d, _ in exact)
    assert within >= 0.95 * len(exact)
    assert all(got[(t, s)][1] == n for t, s, _, n in exact)


def test_first_present_program_never_mixes_groups(spark):
    cols = ["student_id", "term_code", "snapshot", "loaded_ts"] + [
        f"{g}_{f}" for g in en.PROGRAM_GROUPS for f in en.PROGRAM_FIELDS]
    blank_maj = {"maj_desc": "  ", "maj_level": "BACH", "crt_desc": "Data Cert", "crt_level": None,
                 "crt_cip": "11.0101"}
    row = {c: None for c in cols}
    row.update(student_id=1, term_code=1248, snapshot="CENSUS", **blank_maj)
    schema = ", ".join(f"{c} {'bigint' if c == 'student_id' else 'int' if c == 'term_code' else 'timestamp' if c == 'loaded_ts' else 'string'}" for c in cols)
    df = spark.createDataFrame([tuple(row[c] for c in cols)] * 2, schema)
    out = rows_of(en.first_present_program(df))
    assert out == [(1, 1248, "CENSUS", None, "crt", "Data Cert", None, None, "11.0101")]


def test_unduplicated_headcount_applies_exclusions_and_latest_row(spark):
    te_cols = ["student_id", "term_code", "snapshot", "form_of_study", "audit_only", "withdraw_cancel",
               "academic_career", "loaded_ts"] + [f"{g}_{f}" for g in en.PROGRAM_GROUPS for f in ("desc", "level")]
    base = dict.fromkeys(te_cols)

    def row(**kw):
        r = dict(base, term_code=1248, snapshot="CENSUS", form_of_study="Degree Seeking", audit_only="N")
        r.update(kw)
        return tuple(r[c] for c in te_cols)

    import datetime as dt
    t1, t2 = dt.datetime(2024, 9, 1), dt.datetime(2024, 10, 1)
    rows = [row(student_id=1, academic_career="LAW", loaded_ts=t1, maj_desc="Law", maj_level="DOCT"),
            row(student_id=1, academic_career="UGRD", loaded_ts=t2, maj_desc="Econ", maj_level="BACH"),
            row(student_id=2, academic_career="UGRD", loaded_ts=t1, maj_desc="Econ", maj_level="BACH"),
            row(student_id=3, academic_career="GRAD", loaded_ts=t1, audit_only="Y"),
            row(student_id=4, academic_career=None, loaded_ts=t1, withdraw_cancel=None)]
    schema = ", ".join(f"{c} {'bigint' if c == 'student_id' else 'int' if c == 'term_code' else 'timestamp' if c == 'loaded_ts' else 'string'}" for c in te_cols)
    te = spark.createDataFrame(rows, schema)
    lists = spark.createDataFrame([("excluded", 2)], "list_kind string, student_id bigint")
    out = sorted(rows_of(en.unduplicated_headcount(te, lists)), key=str)
    assert out == sorted([("UGRD", "BACH", 1), (None, None, 1)], key=str)
