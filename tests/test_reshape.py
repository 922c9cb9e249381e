import pytest
from pyspark.sql import functions as F

from campuslens.operators import reshape
from tests.oracle import rows_of


@pytest.fixture()
def people(spark):
    rows = [("Econ", "A", 1.0), ("Econ", "A", 3.0), ("Econ", "B", 5.0), ("Math", "B", None), ("Math", None, 2.0)]
    return spark.createDataFrame(rows, "major string, pathway string, score double")


def test_pivot_count_zero_fills_and_drops_null_columns(people):
    out = {r[0]: (r[1], r[2]) for r in rows_of(reshape.pivot_count(people, ["major"], "pathway", ["A", "B"]))}
    assert out == {"Econ": (2, 1), "Math": (0, 1)}


def test_pivot_mean(people):
    out = {r[0]: (r[1], r[2]) for r in rows_of(reshape.pivot_mean(people, ["major"], "pathway", "score", ["A", "B"]))}
    assert out == {"Econ": (2.0, 5.0), "Math": (None, None)}


def test_pivot_unique_raises_on_duplicate_cell(people):
    with pytest.raises(Exception):
        reshape.pivot_unique(people, ["major"], "pathway", "score", ["A", "B"]).collect()
    ok = reshape.pivot_unique(people.filter("score <> 1.0"), ["major"], "pathway", "score", ["A", "B"])
    assert {r[0]: (r[1], r[2]) for r in rows_of(ok)} == {"Econ": (3.0, 5.0), "Math": (None, None)}


def test_spread_repeats(spark):
    df = spark.createDataFrame([(1, 2, "x"), (1, 1, "y"), (2, 1, "z")], "id long, r long, v string")
    out = {r[0]: (r[1], r[2]) for r in rows_of(reshape.spread_repeats(df, ["id"], "v", [F.col("r")]))}
    assert out == {1: ("y", "x"), 2: ("z", None)}


def test_with_totals_and_prune_zero(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "b", 0.0), (2, "a", 0.0), (2, "b", 0.0)],
                               "unit long, col string, v double")
    pruned = reshape.prune_zero(df, ["unit"], "v", ["col"])
    assert rows_of(pruned) == [(1, "a", 2.0)]
    totals = rows_of(reshape.with_totals(pruned, ["v"]))
    assert sorted(totals, key=str) == sorted([(1, "a", 2.0, False), (None, None, 2.0, True)], key=str)


def test_tables_equal_ignores_order_and_counts_repeats(spark):
    a = spark.createDataFrame([(1, "x", "c1"), (1, "x", "c2"), (None, "y", None)], "k long, v string, note string")
    b = spark.createDataFrame([(None, "y", "z"), (1, "x", None), (1, "x", None)], "k long, v string, note string")
    assert reshape.tables_equal(a, b, ignore=["note"])
    assert not reshape.tables_equal(a, b.limit(2), ignore=["note"])


def test_align_by_position(spark):
    a = spark.createDataFrame([("s", 2, "b"), ("s", 1, "a")], "sec string, o int, x string")
    b = spark.createDataFrame([("s", 10, "B"), ("s", 5, "A"), ("s", 20, "C")], "sec string, p int, y string")
    out = rows_of(reshape.align_by_position(a, b, [F.col("o")], [F.col("p")], ["sec"]).select("position", "x", "y"))
    assert sorted(out, key=lambda r: r[0]) == [(1, "a", "A"), (2, "b", "B"), (3, None, "C")]
