"""Reports and partitions that are replaced while something reads or stops. All rows are made up for the tests."""

import datetime as dt

import pytest

from campuslens.operators import upsert
from campuslens.plans import errors, ingest
from campuslens.sources.schemas import TERM_ENROLLMENTS


class Stopped(Exception):
    pass


def stop(*_, **__):
    raise Stopped


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


@pytest.mark.parametrize("step", ["_publish", "write_table"])
def test_a_stopped_ingest_loses_no_earlier_delivery(spark, tmp_path, monkeypatch, step):
    base = {c: None for c in TERM_ENROLLMENTS.fieldNames()}
    for name, ids in (("a", (1, 2)), ("b", (2, 3))):
        rows = [tuple(dict(base, student_id=i, term_code=1248, term_desc="2024 Fall", snapshot="CENSUS", units_taken=3.0,
                           loaded_ts=dt.datetime(2024, 9, 1)).values()) for i in ids]
        spark.createDataFrame(rows, TERM_ENROLLMENTS).write.parquet(str(tmp_path / name))
    load = lambda name: ingest.ingest_term_snapshots(spark, str(tmp_path / name), str(tmp_path / "t"), str(tmp_path / "q"))
    assert load("a").count() == 2
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(upsert, step, stop)
        load("b")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2
    assert sorted(r.student_id for r in load("b").collect()) == [1, 2, 3]


def test_an_error_that_returns_is_reopened(spark):
    rows = [(tag, "E1", key, None, [("A", "1")]) for key, tags in {"x": "ac", "y": "ab", "z": "c", None: "b"}.items() for tag in tags * 2]
    table = spark.createDataFrame(rows, "download_tag string, err_code string, socsec1 string, state_id string, "
                                        "field_values array<struct<name: string, value: string>>")
    found = {r.socsec1: tuple(r)[4:] for r in errors.error_lifecycle(table).collect()}
    assert found == {"x": ("a", "c", 2, True, None, True), "y": ("a", "b", 2, False, "c", False),
                     "z": ("c", "c", 1, True, None, False), None: ("b", "b", 1, False, "c", False)}
