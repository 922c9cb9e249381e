"""Tables that leave the office: numbered columns, template rows, extracts and titled files. All people in them are made up."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from campuslens.operators.reshape import align_by_position
from campuslens.plans import admissions, people, survey
from campuslens.sources.titled import read_titled, write_titled


def test_longest_interest_list_sets_the_width(spark):
    rows = [(1, 7, 1248, " Art ", 3), (1, 7, 1248, "Music", 1), (1, 7, 1248, "Art", 9), (2, 8, 1248, None, 4), (2, 8, 1248, " ", 5),
            *[(3, None, 1242, f"i{k}", 20 - k) for k in range(12)]]
    table = spark.createDataFrame(rows, "application_id long, student_id long, application_term int, subject_area_interest string, export_row long")
    wide = admissions.applicant_interest_columns(table)
    found = {r.application_id: tuple(r)[3:] for r in wide.collect()}
    assert wide.columns[3:] == [f"interest {i}" for i in range(1, 13)]
    assert found == {1: ("Music", "Art", *[None] * 10), 2: (None,) * 12, 3: tuple(f"i{k}" for k in reversed(range(12)))}
    assert admissions.applicant_interest_columns(table.limit(0)).count() == 0


def test_template_row_follows_the_form(spark):
    form = spark.createDataFrame([(3, "Women?"), (1, "All?"), (2, "women?"), (4, "Women?")], "question_id long, question string")
    answers = spark.createDataFrame([(4, 40), (1, 10), (3, None), (2, 20)], "question_id long, value long")
    row = survey.questionnaire_template_row(form, answers)
    assert row.columns == ["All?", "women?", "Women? (2)", "Women? (3)"] and [tuple(r) for r in row.collect()] == [(10, 20, None, 40)]


def test_extract_keeps_values_but_not_students(spark, data_dirs):
    students = spark.read.parquet(os.path.join(data_dirs["sf0.01"], "students.parquet"))
    real, dealt = students.select(*people.EXTRACT_COLUMNS).collect(), people.unlinked_student_extract(students).collect()
    assert sorted(r.row_no for r in dealt) == list(range(1, len(real) + 1))
    for a in people.EXTRACT_COLUMNS:
        assert Counter(r[a] for r in dealt) == Counter(r[a] for r in real)
    for a, b in zip(people.EXTRACT_COLUMNS, people.EXTRACT_COLUMNS[1:]):
        n, m = Counter(r[a] for r in real), Counter(r[b] for r in real)
        together = Counter((r[a], r[b]) for r in dealt)
        for x in n:
            for y in m:
                e = n[x] * m[y] / len(real)
                assert abs(together[x, y] - e) <= 6 * e**0.5 + 6


def test_positions_pair_up_without_a_single_task(spark):
    a = spark.range(0, 900, 3).select(F.col("id").alias("x"))
    b = spark.range(500).select(F.col("id").alias("y"))
    pairs = align_by_position(a, b, [F.desc("x")], [F.col("y")])
    assert sorted((r.position, r.x, r.y) for r in pairs.collect()) == \
        [(i + 1, 897 - 3 * i if i < 300 else None, i) for i in range(500)]


def test_titled_files_give_back_every_value(spark, tmp_path):
    texts = [None, "", " ", "%N", "%0A", 'a, "b"', "line\r\nbreak", "Title one", "ünï", "\\", "'", "N", "plain"]
    rows = [(i, t, 1.5 if i % 2 else None, dt.datetime(2024, 5, 1, 1, 2, 3, i)) for i, t in enumerate(texts * 300)]
    table = spark.createDataFrame(rows, "id long, `a text` string, x double, at timestamp").repartition(3)
    write_titled(table, str(tmp_path / "t"), ["Title one", "Title, two"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 9000)
        found = read_titled(spark, str(tmp_path / "t"), table.schema, 2)
        assert found.rdd.getNumPartitions() > 6
        assert Counter(map(tuple, found.collect())) == Counter(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
