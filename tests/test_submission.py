import tempfile

import duckdb
import pytest

from campuslens.plans import submission as sub
from campuslens.sources.tables import Tables
from tests.oracle import rows_of


def test_reporting_years():
    assert sub.reporting_years() == ["1920", "2021", "2122", "2223", "2324", "2425", "2526"]


def test_routes_by_academic_year_and_template_order(spark, data_dirs):
    d = data_dirs["sf0.01"]
    t = Tables(spark, d)
    out = sub.yearly_submission(t.term_enrollments, t.degrees_conferred, t.applications, t.aid_awards,
                                tempfile.mkdtemp(prefix="subm-"))
    counts = {(r[0], r[1]): r[2] for r in rows_of(out.groupBy("dataset", "reporting_year").count())}
    assert ("completions", "2526") not in counts
    assert {y for ds, y in counts} <= set(sub.reporting_years())
    first = out.filter("dataset = 'completions'").limit(1).collect()[0]
    assert [c["name"] for c in first["record"]] == list(sub.TEMPLATES["completions"])
    want = duckdb.sql(f"""
        SELECT count(*) FROM '{d}/degrees_conferred.parquet'
        WHERE (CAST(substr(completion_term_desc, 1, 4) AS INT) + CASE WHEN completion_term_desc LIKE '%Fall'
               THEN 1 ELSE 0 END) BETWEEN 2020 AND 2025""").fetchall()[0][0]
    assert sum(v for (ds, _), v in counts.items() if ds == "completions") == want


def test_missing_template_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "student_id long")
    with pytest.raises(ValueError):
        sub.conform(df, ["student_id", "Student_ID"])


def test_rows_per_dataset_and_year_match_direct_counts(spark, data_dirs):
    d = data_dirs["odd"]
    t = Tables(spark, d)
    out = sub.yearly_submission(t.term_enrollments, t.degrees_conferred, t.applications, t.aid_awards,
                                tempfile.mkdtemp(prefix="subm-"))
    got = {(r[0], r[1]): r[2] for r in rows_of(out.groupBy("dataset", "reporting_year").count())}
    ay = """lpad(CAST((y - 1) % 100 AS VARCHAR), 2, '0') || lpad(CAST(y % 100 AS VARCHAR), 2, '0')"""
    end_year = """(CAST(substr({d}, 1, 4) AS INT) + CASE WHEN {d} LIKE '%Fall' THEN 1 ELSE 0 END)"""
    sql = f"""
    WITH e AS (SELECT {end_year.format(d='term_desc')} AS y FROM '{d}/term_enrollments.parquet'
               WHERE snapshot = 'CENSUS' AND student_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY student_id, term_code ORDER BY loaded_ts DESC) = 1),
    c AS (SELECT {end_year.format(d='completion_term_desc')} AS y FROM '{d}/degrees_conferred.parquet'),
    a AS (SELECT 2000 + (application_term // 10) % 100 + CASE WHEN application_term % 10 = 8 THEN 1 ELSE 0 END AS y
          FROM (SELECT DISTINCT application_id, application_term FROM '{d}/applications.parquet')),
    f AS (SELECT aid_year AS y FROM (SELECT DISTINCT award_line_id, aid_year FROM '{d}/aid_awards.parquet'
                                      WHERE source_system = 'LEDGER')),
    allrows AS (SELECT 'enrollment' AS ds, {ay} AS code FROM e UNION ALL SELECT 'completions', {ay} FROM c
                UNION ALL SELECT 'admissions', {ay} FROM a UNION ALL SELECT 'aid', {ay} FROM f)
    SELECT ds, code, count(*) FROM allrows
    WHERE code IN ('1920', '2021', '2122', '2223', '2324', '2425', '2526')
      AND NOT (ds = 'completions' AND code = '2526')
    GROUP BY ALL"""
    want = {(ds, code): n for ds, code, n in duckdb.sql(sql).fetchall()}
    assert got == want
