"""Graduate-survey questionnaire: route questions, build fact cells, answer with counts.

A question on the form names what is counted, then a population, and ends with
a gender.  The population is either "<load> <level> students, <race>" or
"<country>, <level>".  These places are read off the sentence and become
nullable filters; students are pre-aggregated into cells over the same
dimensions, and one broadcast join of the (small, fixed) form to the cells
answers every question - no scan per question.

Degrees keep every level a student earned, so a student's cell carries the
set of their levels and a level filter matches when the sets overlap; each
student sits in exactly one cell per dataset, so summing cells gives exact
distinct counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import DEGREE_PRIORITY, category_rank
from ..functions.text import fold_punctuation, map_values, recode, strip_text
from ..operators.columns import transpose_answers
from ..operators.dedupe import keep_first
from ..sources.tables import Tables
from .admissions import admission_survivor

# Term whose enrollment and admissions the survey counts.
SURVEY_TERM = 1248
# Attributes the records do not track; questions naming them are answered as untracked.
UNTRACKED_WORDS = ("rural", "disability", "veteran", "first-generation")

# Wordings at each place of a question and what the records hold for them. "Total" and
# "full-time and part-time" set no filter.
LEVELS = {"master's": ["MAST"], "doctoral": ["DOCT"], "certificate": ["CERT"], "master's and doctoral": ["MAST", "DOCT"],
          "master's and other": ["MAST", "COS", "EDS", "CERT", "SP"]}
LOADS = {"full-time": "Full-Time", "part-time": "Part-Time"}
GENDERS = {"men": ["M"], "women": ["F"], "another gender": ["X", "U"]}
OFFER_FLAGS = {"admission offers": 1, "applications not accepted": 0}
# Races that the form words differently, apart from "/" for "or".
RACES = {"international": "nonresident alien", "race or ethnicity unknown": "race and ethnicity unknown"}
NONRESIDENT = "nonresident alien"
RESIDENTS = "u.s. citizens and permanent residents"
# Second spellings of countries on the form and in the tables.
COUNTRIES = {"republic of korea": "south korea", "korea, republic of": "south korea", "viet nam": "vietnam"}
HOME_COUNTRY = "united states"
ALL_COUNTRIES = "total international students"
OTHER_COUNTRIES = "countries not listed"

_LEVEL = f"({'|'.join(sorted(LEVELS, key=len, reverse=True))})"
_GENDER = f"(total|{'|'.join(GENDERS)})$"
#: Counted, load, level, race, gender.
BY_POPULATION = rf"^(.+?) (?:(full-time and part-time|full-time|part-time) )?{_LEVEL} students(?: who are [^,]+)?, (?:(.+) )?{_GENDER}"
#: Counted, country, level, gender.
BY_COUNTRY = rf"^(enrollment, [a-z-]+|[a-z ]+), (.+), {_LEVEL} {_GENDER}"
#: Everybody in the dataset.
EVERYBODY = r"^[a-z]+,? total( [a-z]+,)? total$"


def canonical_country(c: str | Column) -> Column:
    """Lower-cased, stripped, apostrophe-folded country under one spelling."""
    return recode(F.lower(strip_text(fold_punctuation(c))), COUNTRIES)


def normalized_question(c: str | Column) -> Column:
    return F.lower(strip_text(fold_punctuation(c)))


def route_dataset(question: str | Column) -> Column:
    """Dataset a question counts from, decided on the raw text (case-sensitive)."""
    q = F.col(question) if isinstance(question, str) else question
    return (F.when(q.contains("Enrollment"), "enrollment")
            .when(q.contains("Degree") | q.contains("Certificates"), "degrees")
            .when(q.contains("Admission") | q.contains("Applications"), "admissions")
            .otherwise("enrollment"))


def is_untracked(norm: Column) -> Column:
    hit = F.lit(False)
    for w in UNTRACKED_WORDS:
        hit = hit | norm.contains(w)
    return hit


def question_dataset_routing(survey_questions: DataFrame) -> DataFrame:
    """Per question: the dataset it counts from and whether it asks for an untracked attribute."""
    return survey_questions.select("question_id", route_dataset("question").alias("dataset"),
                                   is_untracked(normalized_question("question")).alias("untracked"))


def question_filters(survey_questions: DataFrame) -> DataFrame:
    """What each distinct question counts: one nullable filter per dimension, null for no restriction.

    ``understood`` is false for a sentence of another form.
    """
    q = F.regexp_replace(normalized_question("question"), r"\s*\([^()]*\)$", "")

    def place(population: int | None, country: int | None) -> Column:
        found = F.lit("")
        if country:
            found = F.regexp_extract(q, BY_COUNTRY, country)
        if population:
            found = F.when(q.rlike(BY_POPULATION), F.regexp_extract(q, BY_POPULATION, population)).otherwise(found)
        return F.nullif(found, F.lit(""))

    counted, race = place(1, 1), F.replace(place(4, None), F.lit("/"), F.lit(" or "))
    country = F.when(~q.rlike(BY_POPULATION), place(None, 2))
    return survey_questions.select("question").distinct().filter("question is not null").select(
        "question", route_dataset("question").alias("q_dataset"), is_untracked(q).alias("untracked"),
        (q.rlike(BY_POPULATION) | q.rlike(BY_COUNTRY) | q.rlike(EVERYBODY)).alias("understood"),
        F.when(counted.endswith("first-time"), "New").alias("q_status"),
        map_values(counted, OFFER_FLAGS).alias("q_offer"), map_values(place(2, None), LOADS).alias("q_load"),
        map_values(place(3, 3), LEVELS).alias("q_levels"), map_values(place(5, 4), GENDERS).alias("q_genders"),
        F.when(country == ALL_COUNTRIES, NONRESIDENT).otherwise(recode(race, RACES)).alias("q_race"),
        F.when(country != ALL_COUNTRIES, canonical_country(country)).alias("q_country"))


def survey_students(term_enrollments: DataFrame, degrees_conferred: DataFrame, applications: DataFrame,
                    students: DataFrame, term_code: int = SURVEY_TERM) -> DataFrame:
    """One row per dataset and student (per student and level for degrees) with the filter dimensions."""
    demo = students.select("student_id", "gender", "race_ethnicity",
                           F.col("citizenship_country").alias("country"))
    enr = keep_first(
        term_enrollments.filter((F.col("snapshot") == "CENSUS") & (F.col("term_code") == term_code)
                                & F.col("student_id").isNotNull())
        .select("student_id", F.col("new_return_status").alias("status"),
                F.col("primary_degree_level").alias("level"), F.col("full_part").alias("load"), "loaded_ts"),
        ["student_id"], [category_rank("level", DEGREE_PRIORITY).asc(), F.col("loaded_ts").desc()])
    enr = enr.drop("loaded_ts").join(demo, "student_id", "left").select(
        F.lit("enrollment").alias("dataset"), "student_id", "status", "level", "load", "gender", "race_ethnicity",
        "country", F.lit(None).cast("int").alias("offer_flag"))
    deg = (degrees_conferred.filter(F.col("student_id").isNotNull()).select("student_id", F.col("degree_level").alias("level"))
           .distinct().join(demo, "student_id", "left").select(
               F.lit("degrees").alias("dataset"), "student_id", F.lit(None).cast("string").alias("status"), "level",
               F.lit(None).cast("string").alias("load"), "gender", "race_ethnicity", "country",
               F.lit(None).cast("int").alias("offer_flag")))
    adm_rows = applications.filter(F.col("application_term") == term_code)
    survivors = admission_survivor(adm_rows).select("student_id", "export_row")
    adm = (adm_rows.dropDuplicates(["export_row"]).join(survivors, ["student_id", "export_row"])
           .select(F.lit("admissions").alias("dataset"), "student_id", F.lit(None).cast("string").alias("status"),
                   F.col("degree_level").alias("level"), F.lit(None).cast("string").alias("load"), "gender",
                   "race_ethnicity", F.col("citizenship_country").alias("country"), "offer_flag"))
    return enr.unionByName(deg).unionByName(adm)


CELL_DIMENSIONS = ("status", "level", "load", "gender", "race_ethnicity", "country", "offer_flag")


def survey_fact_cells(term_enrollments: DataFrame, degrees_conferred: DataFrame, applications: DataFrame,
                      students: DataFrame) -> DataFrame:
    """Distinct students per dataset and combination of the survey's filter dimensions."""
    people = survey_students(term_enrollments, degrees_conferred, applications, students)
    return people.groupBy("dataset", *CELL_DIMENSIONS).agg(F.count_distinct("student_id").alias("students"))


def answer_cells(people: DataFrame) -> DataFrame:
    """Cells for answering: one row per student per dataset, levels held as a set, summed by combination."""
    per_student = people.groupBy("dataset", "student_id").agg(
        F.array_sort(F.collect_set("level")).alias("levels"),
        *[F.first(c, ignorenulls=False).alias(c) for c in CELL_DIMENSIONS if c != "level"])
    per_student = per_student.withColumn("country_key", canonical_country("country"))
    dims = ["status", "levels", "load", "gender", "race_ethnicity", "country_key", "offer_flag"]
    return per_student.groupBy("dataset", *dims).agg(F.count(F.lit(1)).alias("students"))


def answer_questions(survey_questions: DataFrame, people: DataFrame) -> DataFrame:
    """Every question answered with a distinct-student count, or marked unmatched / untracked.

    status 'ok' carries the count; 'unmatched' means that the sentence has
    another form or names a country that nobody in the dataset comes from;
    'untracked' means it asks for an attribute the records do not hold.
    """
    questions = question_filters(survey_questions)
    named = questions.select(F.col("q_country").alias("country_key"), F.lit(True).alias("named")).dropna().distinct()
    cells = answer_cells(people).join(named, "country_key", "left")
    elsewhere = F.col("named").isNull() & (F.col("country_key") != HOME_COUNTRY)
    race = F.lower("race_ethnicity")

    def allows(name: str, condition: Column) -> Column:
        return F.col(name).isNull() | condition

    # The form is small and fixed, so it is broadcast; only matching (cell, question) pairs are emitted.
    counts = (cells.join(F.broadcast(questions), (F.col("dataset") == F.col("q_dataset"))
                         & allows("q_status", F.col("status") == F.col("q_status"))
                         & allows("q_offer", F.col("offer_flag") == F.col("q_offer"))
                         & allows("q_load", F.col("load") == F.col("q_load"))
                         & allows("q_levels", F.arrays_overlap("levels", "q_levels"))
                         & allows("q_genders", F.array_contains("q_genders", F.col("gender")))
                         & allows("q_race", F.when(F.col("q_race") == RESIDENTS, ~race.eqNullSafe(NONRESIDENT))
                                  .otherwise(race == F.col("q_race")))
                         & allows("q_country", F.when(F.col("q_country") == OTHER_COUNTRIES, elsewhere)
                                  .otherwise(F.col("country_key") == F.col("q_country"))))
              .groupBy("question").agg(F.sum("students").alias("students")))
    present = cells.select(F.col("dataset").alias("q_dataset"), F.col("country_key").alias("q_country"),
                           F.lit(True).alias("present")).distinct()
    answers = questions.join(counts, "question", "left").join(present, ["q_dataset", "q_country"], "left")
    absent = (F.col("q_country") != OTHER_COUNTRIES) & F.col("present").isNull()
    status = (F.when(F.col("untracked"), "untracked").when(~F.col("understood") | absent, "unmatched").otherwise("ok"))
    answers = answers.select("question", "students", status.alias("status"))
    return (survey_questions.select("question_id", "section", "question").join(answers, "question", "left")
            .select("question_id", "section", "question", route_dataset("question").alias("dataset"),
                    F.when(F.col("status") == "ok", F.coalesce("students", F.lit(0))).cast("bigint").alias("value"),
                    F.coalesce("status", F.lit("unmatched")).alias("status")))


def graduate_survey_answers(survey_questions: DataFrame, term_enrollments: DataFrame,
                            degrees_conferred: DataFrame, applications: DataFrame,
                            students: DataFrame) -> DataFrame:
    """The form answered from the student records; see ``answer_questions``."""
    return answer_questions(survey_questions,
                            survey_students(term_enrollments, degrees_conferred, applications, students))


def column_names(questions: Sequence[str]) -> list[str]:
    """The questions as names that differ in more than case: a repeated one gets its number behind it."""
    seen, names = Counter(), []
    for question in questions:
        name = question
        while seen[name.lower()]:
            seen[question.lower()] += 1
            name = f"{question} ({seen[question.lower()]})"
        seen[name.lower()] += 1
        names.append(name)
    return names


def questionnaire_template_row(survey_questions: DataFrame, answers: DataFrame) -> DataFrame:
    """The answered form as one row with a column per question in form order; open questions are null.

    The form is small and fixed, so its questions are read first to name the columns.
    """
    form = survey_questions.select("question_id", "question").orderBy("question_id").collect()
    row = transpose_answers(answers, "question_id", "value", [r.question_id for r in form])
    return row.toDF(*column_names([r.question for r in form]))


def questionnaire_template_row_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return questionnaire_template_row(Tables(spark, data_dir).survey_questions, graduate_survey_answers_job(spark, data_dir))


def question_dataset_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return question_dataset_routing(Tables(spark, data_dir).survey_questions)


def survey_fact_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return survey_fact_cells(t.term_enrollments, t.degrees_conferred, t.applications, t.students)


def graduate_survey_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graduate_survey_answers(t.survey_questions, t.term_enrollments, t.degrees_conferred,
                                   t.applications, t.students)


# Expected-result SQL (DuckDB) for the routing and cell reports, used by the tests.
QUESTION_DATASET_ROUTING_SQL = """
SELECT question_id,
  CASE WHEN contains(question, 'Enrollment') THEN 'enrollment'
       WHEN contains(question, 'Degree') OR contains(question, 'Certificates') THEN 'degrees'
       WHEN contains(question, 'Admission') OR contains(question, 'Applications') THEN 'admissions'
       ELSE 'enrollment' END AS dataset,
  regexp_matches(replace(replace(replace(lower(question), '–', '-'), '’', ''''), '‘', ''''),
                 'rural|disability|veteran|first-generation') AS untracked
FROM survey_questions
"""

SURVEY_FACT_CELLS_SQL = """
WITH lvl AS (SELECT ['DOCT', 'MAST', 'EDS', 'CERT', 'SP'] AS o),
e AS (SELECT 'enrollment' AS dataset, t.student_id, new_return_status AS status, primary_degree_level AS level,
             full_part AS load, s.gender, s.race_ethnicity, s.citizenship_country AS country, NULL::INTEGER AS offer_flag
      FROM term_enrollments t LEFT JOIN students s USING (student_id)
      WHERE snapshot = 'CENSUS' AND term_code = 1248 AND t.student_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY t.student_id ORDER BY
        coalesce(list_position(['DOCT', 'MAST', 'EDS', 'CERT', 'SP'], primary_degree_level),
                 CASE WHEN primary_degree_level IS NULL THEN 7 ELSE 6 END), loaded_ts DESC) = 1),
d AS (SELECT DISTINCT 'degrees' AS dataset, d.student_id, NULL::VARCHAR AS status, d.degree_level AS level,
             NULL::VARCHAR AS load, s.gender, s.race_ethnicity, s.citizenship_country AS country, NULL::INTEGER
      FROM degrees_conferred d LEFT JOIN students s USING (student_id) WHERE d.student_id IS NOT NULL),
a AS (SELECT 'admissions' AS dataset, student_id, NULL::VARCHAR AS status, degree_level AS level,
             NULL::VARCHAR AS load, gender, race_ethnicity, citizenship_country AS country, offer_flag
      FROM applications WHERE application_term = 1248 AND student_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY
        CASE enrollment_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 2 ELSE 3 END,
        coalesce(list_position(['DOCT', 'MAST', 'EDS', 'CERT', 'SP'], degree_level),
                 CASE WHEN degree_level IS NULL THEN 7 ELSE 6 END),
        CASE offer_flag WHEN 1 THEN 1 WHEN 0 THEN 2 ELSE 3 END, export_row) = 1),
p AS (SELECT * FROM e UNION ALL SELECT * FROM d UNION ALL SELECT * FROM a)
SELECT dataset, status, level, load, gender, race_ethnicity, country, offer_flag,
       count(DISTINCT student_id) AS students
FROM p GROUP BY ALL
"""
