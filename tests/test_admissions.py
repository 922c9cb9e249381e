import duckdb

from campuslens.plans import admissions as ad
from tests.oracle import rows_of


def test_approx_top_interests_within_bounds(spark, sf001):
    got = rows_of(ad.approx_top_interests_job(spark, sf001))
    exact = duckdb.sql(f"""
        SELECT application_term, lower(trim(subject_area_interest)) AS i, count(DISTINCT application_id)
        FROM '{sf001}/applications.parquet' WHERE subject_area_interest IS NOT NULL GROUP BY ALL""").fetchall()
    apps = dict(duckdb.sql(f"""SELECT application_term, count(DISTINCT application_id)
        FROM '{sf001}/applications.parquet' GROUP BY 1""").fetchall())
    true = {(t, i): n for t, i, n in exact}
    by_term = {}
    for t, i, n in exact:
        by_term.setdefault(t, []).append(n)
    for term, position, interest, estimate in got:
        counts = sorted(by_term[term], reverse=True)
        kth = counts[min(19, len(counts) - 1)]
        slack = 0.01 * apps[term]
        assert true[(term, interest)] >= kth - slack
        assert abs(estimate - true[(term, interest)]) <= max(slack, 1)
        assert 1 <= position <= 20
    assert {t for t, *_ in got} == set(by_term)


def test_survivor_priority_order(spark):
    rows = [(1, 10, 1, "N", "DOCT", 1), (2, 11, 1, "Y", "CERT", 0), (3, 12, 1, "Y", "MAST", None),
            (4, 13, 2, None, "DOCT", 1), (5, 14, 2, "X", "COS", 1), (6, 15, 2, None, "COS", 1),
            (7, 16, None, "Y", "DOCT", 1)]
    df = spark.createDataFrame(rows, "export_row long, application_id long, student_id long, "
                                     "enrollment_flag string, degree_level string, offer_flag int")
    out = {r[0]: r[1] for r in rows_of(ad.admission_survivor(df))}
    assert out == {1: 12, 2: 13}


def test_score_status(spark):
    # made-up score texts covering padding, sentinels and junk
    scores = ["610", " 700 ", "-", "", "  ", None, "n/a", "--", "7.5"]
    rows = [(i, i, i, "SAT I", "ERWS", s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "export_row long, application_id long, student_id long, "
                                     "test_id string, test_component string, score string")
    out = {r[0]: (r[5], r[6]) for r in rows_of(ad.clean_admissions_export(df))}
    assert out == {0: (610, "ok"), 1: (700, "ok"), 2: (None, "missing"), 3: (None, "missing"),
                   4: (None, "missing"), 5: (None, "missing"), 6: (None, "invalid"),
                   7: (None, "invalid"), 8: (None, "invalid")}
