import duckdb

from campuslens.plans import degrees
from tests.oracle import rows_of


def test_approx_quantiles_are_observed_values_within_rank_error(spark, sf001):
    got = rows_of(degrees.approx_time_to_degree_quantiles_job(spark, sf001))
    vals = {}
    for lvl, t in duckdb.sql(f"""SELECT degree_level, time_to_degree_years FROM '{sf001}/degrees_conferred.parquet'
                                 WHERE time_to_degree_years IS NOT NULL""").fetchall():
        vals.setdefault(lvl, []).append(t)
    assert len(got) == 5 * len(vals)
    for lvl, q, years, awards in got:
        xs = sorted(vals[lvl])
        n = len(xs)
        assert awards == n and years in xs
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == years]
        assert min(abs(r - q * n) for r in ranks) <= tol + 1


def test_lower_middle_median(spark):
    rows = [(i, 1, "DOCT", "2024 Spring", float(t)) for i, t in enumerate([3, 5, 4, 6], 1)]
    deg = spark.createDataFrame(rows, "award_id long, student_id long, degree_level string, "
                                      "completion_term_desc string, time_to_degree_years double")
    te = spark.createDataFrame([], "student_id long, snapshot string, primary_degree_level string, "
                                   "term_desc string, new_return_status string")
    st = spark.createDataFrame([(1, "F", "White", "Y", "N")], "student_id long, gender string, "
                               "race_ethnicity string, first_generation string, low_income string")
    out = {r[3]: r[4] for r in rows_of(degrees.program_review_metrics(te, deg, st))}
    assert out["median_time_to_degree"] == 4.0 and out["avg_time_to_degree"] == 4.5
    assert out["count"] == 1 and out["female"] == 1 and out["transfer"] is None


def test_time_metrics_zero_without_times(spark):
    deg = spark.createDataFrame([(1, 7, "DOCT", "2024 Spring", None)],
                                "award_id long, student_id long, degree_level string, "
                                "completion_term_desc string, time_to_degree_years double")
    te = spark.createDataFrame([], "student_id long, snapshot string, primary_degree_level string, "
                                   "term_desc string, new_return_status string")
    st = spark.createDataFrame([], "student_id long, gender string, race_ethnicity string, "
                                   "first_generation string, low_income string")
    out = {r[3]: r[4] for r in rows_of(degrees.program_review_metrics(te, deg, st))}
    assert out["avg_time_to_degree"] == 0.0 and out["median_time_to_degree"] == 0.0 and out["count"] == 1
