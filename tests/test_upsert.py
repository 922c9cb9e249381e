import datetime as dt
import tempfile

import pytest

from campuslens.operators import upsert
from campuslens.operators.upsert import merge_latest, read_current
from campuslens.sources.schemas import ENROLLMENT_KEY, TERM_ENROLLMENTS
from tests.oracle import rows_of

PARTS = ("term_code", "snapshot")


def rows(spark, *specs):
    names = TERM_ENROLLMENTS.fieldNames()
    out = []
    for sid, term, snap, units, day in specs:
        r = dict.fromkeys(names)
        r.update(student_id=sid, term_code=term, term_desc="2024 Fall", snapshot=snap, units_taken=units,
                 loaded_ts=dt.datetime(2024, 9, day))
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, TERM_ENROLLMENTS)


def current(spark, path):
    return sorted((r.student_id, r.term_code, r.snapshot, r.units_taken)
                  for r in read_current(spark, path, TERM_ENROLLMENTS).collect())


def test_latest_delivery_wins_in_any_order(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    assert merge_latest(rows(spark, (1, 1248, "CENSUS", 12.0, 10), (2, 1248, "CENSUS", 9.0, 10)),
                        path, 0, TERM_ENROLLMENTS, ENROLLMENT_KEY, PARTS)
    # a late re-delivery (newer) replaces; a late old row does not; a null key is not merged
    late = rows(spark, (1, 1248, "CENSUS", 15.0, 20), (2, 1248, "CENSUS", 3.0, 1), (None, 1248, "CENSUS", 1.0, 30))
    assert merge_latest(late, path, 1, TERM_ENROLLMENTS, ENROLLMENT_KEY, PARTS)
    assert current(spark, path) == [(1, 1248, "CENSUS", 15.0), (2, 1248, "CENSUS", 9.0)]
    # replaying a committed batch id changes nothing, even with different rows
    assert not merge_latest(rows(spark, (1, 1248, "CENSUS", 99.0, 28)), path, 1, TERM_ENROLLMENTS,
                            ENROLLMENT_KEY, PARTS)
    assert current(spark, path) == [(1, 1248, "CENSUS", 15.0), (2, 1248, "CENSUS", 9.0)]


def test_untouched_partitions_are_kept(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    merge_latest(rows(spark, (1, 1248, "CENSUS", 12.0, 10), (1, 1248, "END", 12.0, 11)), path, 0,
                 TERM_ENROLLMENTS, ENROLLMENT_KEY, PARTS)
    merge_latest(rows(spark, (1, 1248, "END", 6.0, 20)), path, 1, TERM_ENROLLMENTS, ENROLLMENT_KEY, PARTS)
    assert current(spark, path) == [(1, 1248, "CENSUS", 12.0), (1, 1248, "END", 6.0)]
    assert rows_of(spark.read.parquet(path).groupBy("snapshot").count().orderBy("snapshot")) == [
        ("CENSUS", 1), ("END", 1)]


def test_a_stop_after_staging_loses_no_rows(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    merge = lambda batch, i: merge_latest(batch, path, i, TERM_ENROLLMENTS, ENROLLMENT_KEY, PARTS)
    first = rows(spark, (1, 1248, "CENSUS", 12.0, 10))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(upsert, "_publish", stop)
        with pytest.raises(RuntimeError):
            merge(first, 1)
    merge(rows(spark, (2, 1248, "CENSUS", 9.0, 11)), 2)
    merge(first, 1)
    assert current(spark, path) == [(1, 1248, "CENSUS", 12.0), (2, 1248, "CENSUS", 9.0)]
