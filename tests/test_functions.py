from pyspark.sql import functions as F

from campuslens.functions import categories, numeric, terms, text


def one(spark, *exprs, data=None, schema="x string"):
    df = spark.createDataFrame(data if data is not None else [(None,)], schema)
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_text_cleaning(spark):
    rows = [("  Mixed Case\t",), ("   ",), (None,), ("a b",)]
    out = one(spark, text.strip_text("x"), text.is_blank("x"), text.norm_key("x"), data=rows)
    assert out == [("Mixed Case", False, "mixed case"), ("", True, None), (None, True, None), ("a b", False, "a b")]
    assert one(spark, text.normalize_text("x"), data=[(" Master’s – Total ",)]) == [("master's - total",)]
    assert one(spark, text.email_login("x"), data=[("ab1c@univ.example.edu",), ("ab1c",)]) == [("ab1c",), ("ab1c",)]


def test_mapping_and_classification(spark):
    data = [("VERB",), ("MATH",), ("COMP",), (None,)]
    out = one(spark, text.recode("x", {"VERB": "ERWS", "MATH": "MTSS"}), text.map_values("x", {"VERB": "v"}),
              text.classify_sets("x", {"verbal": ["VERB"], "math": ["MATH", "MTSS"]}),
              text.flag(F.col("x") == "COMP", "Yes", "No"), data=data)
    assert out == [("ERWS", "v", "verbal", "No"), ("MTSS", None, "math", "No"), ("COMP", None, None, "Yes"),
                   (None, None, None, "No")]
    kw = text.classify_keywords("x", {"Complete": ["resolved"], "New Error": ["new"]}, default="Recurring error")
    assert one(spark, kw, data=[("All Resolved",), ("new rows",), ("other",)]) == [
        ("Complete",), ("New Error",), ("Recurring error",)]
    assert one(spark, text.extract("x", r"Err=([A-Z0-9]+)"), data=[("a?Err=E12&b",), ("none",)]) == [("E12",), (None,)]


def test_null_keeping_negations(spark):
    data = [("Y",), ("N",), (None,)]
    out = one(spark, text.not_equal_keep_null("x", "Y"), text.not_in_keep_null("x", ["Y", "W"]), data=data)
    assert out == [(False, False), (True, True), (True, True)]


def test_category_rank_keeps_unknown_values_last(spark):
    data = [("MAST",), ("COS",), (None,), ("DOCT",)]
    out = one(spark, categories.category_rank("x", categories.DEGREE_PRIORITY),
              categories.category_rank("x", categories.DEGREE_PRIORITY, null_with_unknown=True),
              categories.category_rank("x", categories.DEGREE_PRIORITY, unknown_last=False), data=data)
    assert out == [(2, 2, 2), (6, 6, None), (7, 6, None), (1, 1, 1)]
    assert one(spark, categories.level_at(F.lit(None).cast("int"), ["a", "b"]),
               categories.level_at(F.lit(2), ["a", "b"]), categories.level_at(F.lit(3), ["a", "b"])) == [
        (None, "b", None)]


def test_half_even_rounding_on_the_scaled_double(spark):
    data = [(0.125,), (1.015,), (2.675,), (-0.125,), (None,)]
    out = one(spark, numeric.round_half_even("x", 2), data=data, schema="x double")
    # 2.675 * 100 is exactly 267.5 as a double, so half-even gives 268 (as numpy and pandas do)
    assert out == [(0.12,), (1.01,), (2.68,), (-0.12,), (None,)]


def test_safe_ratio_and_whole_numbers(spark):
    out = one(spark, numeric.safe_ratio("a", "b"), data=[(1.0, 0.0), (1.0, 4.0), (None, 2.0)],
              schema="a double, b double")
    assert out == [(None,), (0.25,), (None,)]
    assert one(spark, numeric.whole_number("x"), data=[(" 610 ",), ("7.5",), ("-",), ("99999999999999999999",)]) == [
        (610,), (None,), (None,), (None,)]


def test_terms_and_academic_years(spark):
    data = [("2024 Fall",), ("2024 Spring",), ("2024 Summer",), ("bad",)]
    out = one(spark, terms.term_year("x"), terms.season_rank("x"), terms.term_code_of("x"), data=data)
    assert out == [(2024, 3, 1248), (2024, 1, 1242), (2024, 2, 1246), (None, None, None)]
    assert one(spark, terms.academic_year_label(F.lit(2024)), terms.academic_year_code(F.lit(2000)),
               terms.academic_year_code_from_name(F.lit("AY2019-20"))) == [("23-24", "9900", "1920")]
