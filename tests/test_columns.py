from pyspark.sql import functions as F

from campuslens.operators import columns
from tests.oracle import rows_of


def test_select_and_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "SOCSEC1 long, `Comments V1` long, `Notes: A` long, `  ` long")
    assert columns.select_matching(df, ["comment"], r"^Notes", keep=["SOCSEC1"]).columns == [
        "SOCSEC1", "Comments V1", "Notes: A"]
    out = columns.normalize_headers(df, {"socsec1": "SSN"}, sort=True)
    assert out.columns == sorted(["SSN", "Comments V1", "Notes: A", "column_3"])


def test_dedupe_ignoring_keeps_first_in_order(spark):
    df = spark.createDataFrame([(1, "a", "2025"), (1, "a", "2024"), (2, "b", "2025")],
                               "item long, kw string, map_version string")
    out = rows_of(columns.dedupe_ignoring(df, ["map_version"], order_by=[F.col("map_version")]))
    assert sorted(out) == [(1, "a", "2024"), (2, "b", "2025")]


def test_transpose_and_formatting(spark):
    answers = spark.createDataFrame([(2, "5"), (1, "-")], "question_id long, value string")
    row = columns.transpose_answers(answers, "question_id", "value", [1, 2]).collect()[0]
    assert list(row) == ["-", "5"]
    df = spark.createDataFrame([(12345, 0.1234, "Recurring errors in section E4127 of the download")],
                               "n long, share double, s string")
    out = df.select(columns.format_summary("%s rows (%s)", columns.thousands(F.col("n")),
                                           columns.one_decimal_percent(F.col("share"))),
                    columns.section_name(F.col("s"))).collect()[0]
    assert out[0] == "12,345 rows (12.3%)" and len(out[1]) == 31


def test_skip_stack_and_union_keys(spark):
    df = spark.createDataFrame([(1, "title", None), (2, "a", 1), (3, "b", 2)], "row_no long, x string, y long")
    assert rows_of(columns.skip_rows(df, 1, [F.col("row_no")])) == [(2, "a", 1), (3, "b", 2)]
    assert columns.skip_columns(df, 1).columns == ["x", "y"]
    a = spark.createDataFrame([(1, "p")], "id long, p string")
    b = spark.createDataFrame([(2, 5.0)], "id long, q double")
    st = sorted(rows_of(columns.stack({"old": a, "new": b}, "version")), key=str)
    assert st == sorted([(1, "p", "old", None), (2, None, "new", 5.0)], key=str)
    keys = sorted(r[0] for r in rows_of(columns.union_keys([(a, "id"), (b, "id")], "student_id")))
    assert keys == [1, 2]


def test_part_years_between_and_round_numeric(spark):
    from campuslens.functions import numeric, terms, text
    df = spark.createDataFrame([("E1: bad value", "2024 Fall", 2022, 1.005, 3)], "s string, t string, y int, v double, n int")
    out = df.select(text.part("s", ":", 1), terms.years_between("t", "y")).collect()[0]
    assert tuple(out) == ("E1", 2)
    assert rows_of(numeric.round_numeric(df.select("v", "n"), 2)) == [(1.0, 3)]
