import os
import tempfile

from campuslens.plans import ingest
from campuslens.sources.schemas import TERM_ENROLLMENTS
from tests.oracle import assert_same, rows_of


def test_ingest_matches_reference_and_reruns_identically(spark, data_dirs):
    d = data_dirs["odd"]
    out = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(d, "term_enrollments.parquet")
    first = ingest.ingest_term_snapshots(spark, src, f"{out}/t", f"{out}/q")
    assert_same(first, d, ingest.INGEST_TERM_SNAPSHOTS_SQL)
    before = sorted(rows_of(first), key=str)
    again = ingest.ingest_term_snapshots(spark, src, f"{out}/t", f"{out}/q")
    assert sorted(rows_of(again), key=str) == before
    quarantined = ingest.read_quarantine(spark, f"{out}/q")
    import duckdb
    valid_rows = duckdb.sql(ingest.INGEST_TERM_SNAPSHOTS_SQL.replace("SELECT DISTINCT *", "SELECT count(*)")
                            .replace("FROM term_enrollments", f"FROM '{src}'")).fetchall()[0][0]
    assert quarantined.count() == spark.read.parquet(src).count() - valid_rows


def test_quarantine_reasons(spark):
    import datetime as dt
    # made-up deliveries: one valid row and one for each validation rule
    ts = dt.datetime(2024, 9, 1)
    base = {c: None for c in TERM_ENROLLMENTS.fieldNames()}
    def row(**kw):
        r = dict(base, student_id=1, term_code=1248, term_desc="2024 Fall", snapshot="CENSUS", loaded_ts=ts)
        r.update(kw)
        return tuple(r[c] for c in TERM_ENROLLMENTS.fieldNames())
    rows = [row(), row(student_id=None), row(term_code=1242), row(snapshot="MIDTERM"), row(units_taken=41.0),
            row(units_taken=40.0)]
    df = spark.createDataFrame(rows, TERM_ENROLLMENTS)
    reasons = sorted(r[0] for r in df.select(ingest.invalid_reason(df)).collect() if r[0])
    assert reasons == ["missing student_id", "term_code does not match term_desc", "units_taken out of range",
                       "unknown snapshot"]


def test_upsert_any_order_and_repeats(spark, data_dirs):
    d = data_dirs["sf0.01"]
    src = spark.read.schema(TERM_ENROLLMENTS).parquet(os.path.join(d, "term_enrollments.parquet"))
    a = ingest.current_enrollment_upsert(src, tempfile.mkdtemp(prefix="ups-") + "/c", newest_first=True)
    assert_same(a, d, ingest.CURRENT_ENROLLMENT_UPSERT_SQL)
    path = tempfile.mkdtemp(prefix="ups-") + "/c"
    b = ingest.current_enrollment_upsert(src, path, period="year", newest_first=False)
    assert_same(b, d, ingest.CURRENT_ENROLLMENT_UPSERT_SQL)
    # applying the same batches again (a restart with the same batch ids) changes nothing
    c = ingest.current_enrollment_upsert(src, path, period="year", newest_first=False)
    assert_same(c, d, ingest.CURRENT_ENROLLMENT_UPSERT_SQL)


def test_late_deliveries_complete_a_term(spark):
    import datetime as dt
    # made-up deliveries of one term; the second repeats a row of the first, and each has one invalid row
    out = tempfile.mkdtemp(prefix="ingest-")
    base = {c: None for c in TERM_ENROLLMENTS.fieldNames()}
    for name, ids in (("a", (1, 2, None)), ("b", (2, 3, None))):
        rows = [tuple(dict(base, student_id=i, term_code=1248, term_desc="2024 Fall", snapshot="CENSUS", units_taken=3.0,
                           maj_desc=None if i else name, loaded_ts=dt.datetime(2024, 9, 1)).values()) for i in ids]
        spark.createDataFrame(rows, TERM_ENROLLMENTS).write.parquet(f"{out}/{name}")
    for name in "abb":
        table = ingest.ingest_term_snapshots(spark, f"{out}/{name}", f"{out}/t", f"{out}/q")
    assert sorted(r.student_id for r in table.collect()) == [1, 2, 3]
    assert sorted(r.maj_desc for r in ingest.read_quarantine(spark, f"{out}/q").collect()) == ["a", "b"]
