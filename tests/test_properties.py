"""Property tests: survivorship, pseudonym ranks and diff counts on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campuslens.operators.dedupe import keep_first
from campuslens.operators.masking import consecutive_ranks
from campuslens.plans.errors import error_change_counts
from tests.oracle import rows_of

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(0, 5))
rows = st.lists(st.tuples(keys, st.integers(0, 3), st.integers(0, 1000)), min_size=0, max_size=40)


@SETTINGS
@given(rows)
def test_keep_first_is_partition_independent_and_idempotent(spark, data):
    df = spark.createDataFrame(data, "k long, t long, v long")
    order = [F.col("t").desc(), F.col("v").asc()]
    once = sorted(rows_of(keep_first(df, ["k"], order)), key=str)
    shuffled = sorted(rows_of(keep_first(df.repartition(3), ["k"], order)), key=str)
    twice = sorted(rows_of(keep_first(keep_first(df, ["k"], order), ["k"], order)), key=str)
    best = {}
    for k, t, v in data:
        cur = best.get(k)
        if cur is None or (t, -v) > (cur[1], -cur[2]):
            best[k] = (k, t, v)
    assert once == shuffled == twice == sorted(best.values(), key=str)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12)), max_size=60))
def test_consecutive_ranks_are_a_gap_free_bijection(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = dict(rows_of(consecutive_ranks(df, "id", "n", partitions=4)))
    distinct = sorted({i for i in ids if i is not None})
    assert got == {v: r for r, v in enumerate(distinct, 1)}


identity = st.tuples(st.sampled_from(["E1", "E2"]), st.sampled_from(["s1", "s2", None]), st.sampled_from(["a", "b"]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["2024-11-04", "2024-12-02"]), identity), max_size=30))
def test_change_counts_laws(spark, data):
    ts = dt.datetime(2024, 12, 1)
    rows = [(i, tag, ts, code, s, "S", 0, [("F", v)], None, None) for i, (tag, (code, s, v)) in enumerate(data)]
    df = spark.createDataFrame(rows, "error_row_id long, download_tag string, downloaded_ts timestamp, "
                                     "err_code string, socsec1 string, state_id string, fakeyint long, "
                                     "field_values array<struct<name:string,value:string>>, comments string, "
                                     "assigned_to string")
    got = {r[0]: r[1:] for r in rows_of(error_change_counts(df))}
    for code in {c for _, (c, _, _) in data}:
        old = {(s, v) for tag, (c, s, v) in data if c == code and tag == "2024-11-04"}
        new = {(s, v) for tag, (c, s, v) in data if c == code and tag == "2024-12-02"}
        gone, persisting, fresh = got[code]
        assert persisting + fresh == len(new) and gone + persisting == len(old)
