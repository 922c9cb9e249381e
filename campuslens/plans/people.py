"""Student records and hand-made lists: identity, profiles, rosters, pathways, cohorts.

Uploaded lists identify people by e-mail address or bare login with stray
case and spaces, so every match compares stripped, lower-cased values.  Null
keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import GROUP_YEARS, category_rank, level_at
from ..functions.terms import term_ordinal, term_year
from ..functions.text import email_login, norm_key, strip_text
from ..operators.dedupe import keep_first
from ..operators.masking import consecutive_ranks, pseudonym
from ..operators.positions import number_in_order
from ..operators.profile import frequency, profile
from ..session import work_dir
from ..sources.sinks import read_back, replace_report, write_table
from ..sources.tables import Tables
from . import _sql

# Identifier columns left out of the student profile; demographic columns; roster kinds compared.
PROFILE_EXCLUDED = ("student_id", "full_name", "updated_ts")
DEMOGRAPHICS = ("gender", "race_ethnicity", "citizenship_country", "first_generation", "low_income")
ROSTER_KINDS = ("council_roster", "residence_roster", "pathway")
# Lists whose students other systems are asked about, and columns that a practice extract holds.
REQUEST_KINDS = ("council_roster", "residence_roster", "pathway", "deferral", "graduation_cohort")
EXTRACT_COLUMNS = (*DEMOGRAPHICS, "admit_term")


def lower_strip(c) -> F.Column:
    return F.lower(strip_text(c))


def list_rows(uploaded_lists: DataFrame, kind: str) -> DataFrame:
    return uploaded_lists.filter(F.col("list_kind") == kind)


def student_emails(students: DataFrame) -> DataFrame:
    """(student_id, email_key) for students with an e-mail address."""
    return students.select("student_id", lower_strip("email").alias("email_key")).filter(
        F.col("email_key").isNotNull())


def column_profile(students: DataFrame) -> DataFrame:
    """Value counts and percents of every student column but the identifiers, nulls included."""
    cols = [c for c in students.columns if c not in PROFILE_EXCLUDED]
    return profile(students, cols, dropna=False)


def student_identity_lookup(students: DataFrame) -> DataFrame:
    """One row per student: normalised e-mail, login and state id."""
    email = norm_key("email")
    login = F.coalesce(F.lower(strip_text("computing_id")), email_login(email))
    return students.select("student_id", email.alias("email_norm"), login.alias("login"), "state_id")


def list_row_counts(uploaded_lists: DataFrame) -> DataFrame:
    """Rows, distinct students and distinct e-mails per uploaded list."""
    return uploaded_lists.groupBy("list_kind", "list_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("student_id").alias("distinct_students"),
        F.count_distinct(lower_strip("email")).alias("distinct_emails"))


def roster_not_found(uploaded_lists: DataFrame, students: DataFrame) -> DataFrame:
    """Residence-roster e-mails (normalised) matching no student, with their entry counts."""
    roster = list_rows(uploaded_lists, "residence_roster").select(lower_strip("email").alias("email"))
    known = student_emails(students).select(F.col("email_key"))
    unmatched = roster.join(known, roster["email"] == known["email_key"], "left_anti")
    return unmatched.groupBy("email").agg(F.count(F.lit(1)).alias("entries"))


def matched_students(uploaded_lists: DataFrame, students: DataFrame, kind: str) -> DataFrame:
    """(student_id, code) for list rows of ``kind`` whose e-mail matches a student."""
    rows = list_rows(uploaded_lists, kind).select(lower_strip("email").alias("email_key"), "code")
    return rows.join(student_emails(students), "email_key").select("student_id", "code")


def roster_profile(uploaded_lists: DataFrame, students: DataFrame,
                   term_enrollments: DataFrame) -> DataFrame:
    """Percent profile of matched residence-roster students, with their highest class year."""
    ids = matched_students(uploaded_lists, students, "residence_roster").select("student_id").distinct()
    years = (term_enrollments.filter(F.col("student_id").isNotNull())
             .groupBy("student_id")
             .agg(F.max(category_rank("student_group_year", GROUP_YEARS, unknown_last=False)).alias("y"))
             .select("student_id", level_at("y", GROUP_YEARS).alias("student_group_year")))
    people = (ids.join(students.select("student_id", "gender", "race_ethnicity", "citizenship_country",
                                       "first_generation"), "student_id")
              .join(years, "student_id", "left"))
    cols = ["gender", "race_ethnicity", "citizenship_country", "first_generation", "student_group_year"]
    return profile(people, cols, dropna=False)


def pathway_frequency(uploaded_lists: DataFrame) -> DataFrame:
    """Distinct students (by e-mail) per pathway and percent of all student choices."""
    pairs = (list_rows(uploaded_lists, "pathway")
             .select(F.col("code").alias("pathway"), lower_strip("email").alias("email_key"))
             .filter(F.col("email_key").isNotNull()).distinct())
    return frequency(pairs, "pathway", dropna=False)


def pathway_major_matrix(uploaded_lists: DataFrame, students: DataFrame,
                         term_enrollments: DataFrame) -> DataFrame:
    """Matched pathway students per (major, pathway), zero-filled over both observed lists.

    The grid is the product of the distinct majors and distinct pathways,
    whose sizes are catalogue sizes, not row counts.
    """
    matched = matched_students(uploaded_lists, students, "pathway").withColumnRenamed("code", "pathway")
    latest = keep_first(
        term_enrollments.filter(F.col("student_id").isNotNull())
        .select("student_id", "term_code", "loaded_ts", strip_text("maj_desc").alias("major")),
        ["student_id"], [F.col("term_code").desc(), F.col("loaded_ts").desc()])
    people = matched.join(latest.select("student_id", "major"), "student_id", "left")
    counts = (people.filter(F.col("major").isNotNull() & F.col("pathway").isNotNull())
              .groupBy("major", "pathway").agg(F.count_distinct("student_id").alias("students")))
    majors = people.select("major").dropna().distinct()
    pathways = people.select("pathway").dropna().distinct()
    grid = majors.crossJoin(pathways)
    return (grid.join(counts, ["major", "pathway"], "left")
            .select("major", "pathway", F.coalesce("students", F.lit(0)).cast("bigint").alias("students")))


def pathway_demographics(uploaded_lists: DataFrame, students: DataFrame) -> DataFrame:
    """Unrounded shares of each non-null demographic value among matched pathway students."""
    ids = matched_students(uploaded_lists, students, "pathway").select("student_id").distinct()
    people = ids.join(students.select("student_id", *DEMOGRAPHICS), "student_id")
    return profile(people, list(DEMOGRAPHICS), dropna=True, digits=None, share_name="share", scale=1.0)


def council_membership(uploaded_lists: DataFrame) -> DataFrame:
    """For each pathway member (by e-mail), whether and on how many councils they sit.

    A council entry with '@' matches the member's address; one without is a
    login and matches the part of the address before '@'.
    """
    members = (list_rows(uploaded_lists, "pathway").select(lower_strip("email").alias("email"))
               .dropna().distinct().withColumn("login", email_login("email")))
    entries = (list_rows(uploaded_lists, "council_roster")
               .select("list_name", lower_strip("email").alias("entry")).dropna(subset=["entry"]))
    by_address = entries.filter(F.col("entry").contains("@")).join(
        members, F.col("entry") == members["email"]).select("email", "list_name")
    by_login = entries.filter(~F.col("entry").contains("@")).join(
        members, F.col("entry") == members["login"]).select("email", "list_name")
    hits = by_address.union(by_login).groupBy("email").agg(F.count_distinct("list_name").alias("councils"))
    out = members.join(hits, "email", "left")
    councils = F.coalesce(F.col("councils"), F.lit(0)).cast("bigint")
    return out.select("email", F.when(councils > 0, "Yes").otherwise("No").alias("on_council"),
                      councils.alias("councils"))


def resolve_entries(uploaded_lists: DataFrame, students: DataFrame, kinds=ROSTER_KINDS) -> DataFrame:
    """(list_kind, student_id) for list entries resolved by address or login."""
    entries = (uploaded_lists.filter(F.col("list_kind").isin(*kinds))
               .select("list_kind", lower_strip("email").alias("entry")).dropna(subset=["entry"]))
    by_address = entries.filter(F.col("entry").contains("@")).join(
        student_emails(students), F.col("entry") == F.col("email_key")).select("list_kind", "student_id")
    logins = students.select("student_id", F.lower("computing_id").alias("login")).dropna()
    by_login = entries.filter(~F.col("entry").contains("@")).join(
        logins, F.col("entry") == F.col("login")).select("list_kind", "student_id")
    return by_address.union(by_login).distinct()


def cross_list_overlap(uploaded_lists: DataFrame, students: DataFrame, kinds=ROSTER_KINDS) -> DataFrame:
    """Distinct students common to each pair of roster kinds (and each kind alone)."""
    spark = uploaded_lists.sparkSession
    resolved = resolve_entries(uploaded_lists, students, kinds)
    a = resolved.withColumnRenamed("list_kind", "kind_a")
    b = resolved.withColumnRenamed("list_kind", "kind_b")
    counts = (a.join(b, "student_id").filter(F.col("kind_a") <= F.col("kind_b"))
              .groupBy("kind_a", "kind_b").agg(F.count(F.lit(1)).alias("students")))
    ordered = sorted(kinds)
    pairs = [(x, y) for i, x in enumerate(ordered) for y in ordered[i:]]
    grid = spark.createDataFrame(pairs, "kind_a string, kind_b string")
    # at most one count row per pair of kinds
    return (grid.join(F.broadcast(counts), ["kind_a", "kind_b"], "left")
            .select("kind_a", "kind_b", F.coalesce("students", F.lit(0)).cast("bigint").alias("students")))


def graduation_flags(uploaded_lists: DataFrame, degrees_conferred: DataFrame,
                     terms: tuple[str, ...] = ("2023 Fall", "2024 Spring")) -> DataFrame:
    """Each cohort student: 'Yes' with the (earliest) matching term if a bachelor's was earned then."""
    cohort = list_rows(uploaded_lists, "graduation_cohort").select("student_id").dropna().distinct()
    earned = (degrees_conferred
              .filter((F.col("degree_level_num") == 1) & F.col("completion_term_desc").isin(*terms))
              .groupBy("student_id")
              .agg(F.min(F.struct(term_ordinal("completion_term_desc").alias("o"),
                                  F.col("completion_term_desc").alias("t"))).alias("m"))
              .select("student_id", F.col("m.t").alias("completion_term")))
    out = cohort.join(earned, "student_id", "left")
    return out.select("student_id",
                      F.when(F.col("completion_term").isNotNull(), "Yes").otherwise("No").alias("graduated"),
                      "completion_term")


def deferral_rows(uploaded_lists: DataFrame) -> DataFrame:
    return list_rows(uploaded_lists, "deferral")


def deferral_lag(uploaded_lists: DataFrame, term_enrollments: DataFrame) -> DataFrame:
    """Distinct students per number of years between deferral file year and first enrolled term."""
    d = (deferral_rows(uploaded_lists).filter(F.col("student_id").isNotNull())
         .select("student_id", term_year("list_name").alias("deferral_year"), "list_name", "row_no")
         .filter(F.col("deferral_year").isNotNull()))
    first_def = keep_first(d, ["student_id"], [F.col("deferral_year").asc(), F.col("list_name").asc(),
                                               F.col("row_no").asc()])
    starts = keep_first(term_enrollments.filter(F.col("student_id").isNotNull())
                        .select("student_id", "term_code", "term_desc"),
                        ["student_id"], [F.col("term_code").asc()])
    both = first_def.join(starts, "student_id", "full")
    lag = (term_year("term_desc") - F.col("deferral_year")).cast("int")
    return both.select(lag.alias("lag_years"), "student_id").groupBy("lag_years").agg(
        F.count_distinct("student_id").alias("students"))


def earliest_terms(term_enrollments: DataFrame) -> DataFrame:
    """(student_id, earliest_term): first term description by year, then Spring < Summer < Fall."""
    terms = term_enrollments.select("student_id", "term_desc").dropna(subset=["student_id"]).distinct()
    first = keep_first(terms, ["student_id"], [term_ordinal("term_desc").asc_nulls_last(),
                                               F.col("term_desc").asc()])
    return first.withColumnRenamed("term_desc", "earliest_term")


def masked_deferrals(uploaded_lists: DataFrame, term_enrollments: DataFrame) -> DataFrame:
    """Deferral rows with earliest start term and a consecutive pseudonym instead of the id."""
    rows = deferral_rows(uploaded_lists).select("list_name", "row_no", "student_id")
    ranks = consecutive_ranks(rows, "student_id", "__rank")
    out = (rows.join(ranks, "student_id", "left")
           .join(earliest_terms(term_enrollments), "student_id", "left"))
    return out.select("list_name", "row_no", pseudonym("__rank").alias("pseudonym"), "earliest_term")


def pseudonymize_students(students: DataFrame) -> DataFrame:
    """Every student id with 'Student N', N its rank among all ids ascending."""
    ranks = consecutive_ranks(students, "student_id", "__rank")
    return students.select("student_id").join(ranks, "student_id", "left").select(
        "student_id", pseudonym("__rank").alias("pseudonym"))


def student_request_list(uploaded_lists: DataFrame, students: DataFrame) -> DataFrame:
    """Every student on a hand-made list, with the kinds and the number of lists, to request their records elsewhere.

    An entry names its student by id or else by e-mail or login; it may match several students.
    """
    entries = uploaded_lists.filter(F.col("list_kind").isin(*REQUEST_KINDS)).select(
        "student_id", norm_key("email").alias("key"), "list_kind", "list_name").distinct()
    address, login = norm_key("email").alias("key"), norm_key("computing_id").alias("key")
    known = (students.select("student_id", address).filter(F.col("key").contains("@"))
             .union(students.select("student_id", login).filter(~F.col("key").contains("@"))))
    by_id = entries.filter(F.col("student_id").isNotNull()).select("student_id", "list_kind", "list_name")
    by_key = (entries.filter(F.col("student_id").isNull() & F.col("key").isNotNull()).drop("student_id")
              .join(known, "key").select("student_id", "list_kind", "list_name"))
    return by_id.union(by_key).groupBy("student_id").agg(F.array_sort(F.collect_set("list_kind")).alias("list_kinds"),
                                                         F.count_distinct("list_name").alias("lists"))


def publish_request_list(requests: DataFrame, path: str) -> DataFrame:
    """Publish the list as a table and its ids, one to a line, as text files; both replace the former ones whole."""
    stored = replace_report(requests, f"{path}/students")
    replace_report(stored.select(F.col("student_id").cast("string").alias("value")), f"{path}/student_ids", fmt="text")
    return stored


def unlinked_student_extract(students: DataFrame, columns=EXTRACT_COLUMNS) -> DataFrame:
    """Each of ``columns`` with its real values in a random order of its own, so that no row belongs to a student."""
    found = None
    for column in columns:
        dealt = number_in_order(students.select(column, F.rand().alias("__at")), ["__at"], "row_no").drop("__at")
        found = dealt if found is None else found.join(dealt, "row_no")
    return found.select("row_no", *columns)


def student_request_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return publish_request_list(student_request_list(t.uploaded_lists, t.students), work_dir(spark, "student_request_list"))


def unlinked_student_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlinked_student_extract(Tables(spark, data_dir).students)


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(Tables(spark, data_dir).students)


def student_identity_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup and land it as a table, returning the landed table."""
    lookup = student_identity_lookup(Tables(spark, data_dir).students)
    return read_back(lookup, write_table(lookup, f"{work_dir(spark, 'student_identity_lookup')}/lookup"))


def list_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_row_counts(Tables(spark, data_dir).uploaded_lists)


def roster_not_found_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return roster_not_found(t.uploaded_lists, t.students)


def roster_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return roster_profile(t.uploaded_lists, t.students, t.term_enrollments)


def pathway_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pathway_frequency(Tables(spark, data_dir).uploaded_lists)


def pathway_major_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pathway_major_matrix(t.uploaded_lists, t.students, t.term_enrollments)


def pathway_demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pathway_demographics(t.uploaded_lists, t.students)


def council_membership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return council_membership(Tables(spark, data_dir).uploaded_lists)


def cross_list_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cross_list_overlap(t.uploaded_lists, t.students)


def graduation_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graduation_flags(t.uploaded_lists, t.degrees_conferred)


def deferral_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return deferral_lag(t.uploaded_lists, t.term_enrollments)


def masked_deferrals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return masked_deferrals(t.uploaded_lists, t.term_enrollments)


def pseudonymize_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pseudonymize_students(Tables(spark, data_dir).students)


# Expected-result SQL (DuckDB) for the reports above, used by the tests.
_LS = _sql.strip
COLUMN_PROFILE_SQL = """
WITH l AS (
  SELECT * FROM (SELECT computing_id, email, state_id, gender, race_ethnicity, citizenship_country,
                        first_generation, low_income, CAST(admit_term AS VARCHAR) AS admit_term FROM students)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (computing_id, email, state_id, gender, race_ethnicity,
                         citizenship_country, first_generation, low_income, admit_term)))
SELECT column_name, value, count(*) AS n,
       round_even(CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM students) * 100, 0) / 100 AS percent
FROM l GROUP BY ALL
"""

STUDENT_IDENTITY_LOOKUP_SQL = f"""
SELECT student_id, nullif(lower({_LS('email')}), '') AS email_norm,
       coalesce(lower({_LS('computing_id')}), split_part(nullif(lower({_LS('email')}), ''), '@', 1)) AS login,
       state_id
FROM students
"""

LIST_ROW_COUNTS_SQL = f"""
SELECT list_kind, list_name, count(*) AS rows, count(DISTINCT student_id) AS distinct_students,
       count(DISTINCT lower({_LS('email')})) AS distinct_emails
FROM uploaded_lists GROUP BY ALL
"""

ROSTER_NOT_FOUND_SQL = f"""
WITH r AS (SELECT lower({_LS('email')}) AS email FROM uploaded_lists WHERE list_kind = 'residence_roster')
SELECT email, count(*) AS entries FROM r
WHERE email IS NULL OR email NOT IN (SELECT lower({_LS('email')}) FROM students WHERE email IS NOT NULL)
GROUP BY email
"""

_MATCHED = f"""
matched AS (
  SELECT DISTINCT s.student_id, l.code FROM uploaded_lists l
  JOIN students s ON lower({_LS('l.email')}) = lower({_LS('s.email')})
  WHERE l.list_kind = '__KIND__')"""

ROSTER_PROFILE_SQL = f"""
WITH {_MATCHED.replace('__KIND__', 'residence_roster')},
ids AS (SELECT DISTINCT student_id FROM matched),
yr AS (SELECT student_id,
         ['First-Year', 'Second-Year', 'Third-Year', 'Fourth-Year'][max(list_position(
           ['First-Year', 'Second-Year', 'Third-Year', 'Fourth-Year'], student_group_year))] AS student_group_year
       FROM term_enrollments WHERE student_id IS NOT NULL GROUP BY student_id),
p AS (SELECT s.gender, s.race_ethnicity, s.citizenship_country, s.first_generation, yr.student_group_year
      FROM ids JOIN students s USING (student_id) LEFT JOIN yr USING (student_id)),
l AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (value FOR column_name IN (gender, race_ethnicity,
      citizenship_country, first_generation, student_group_year)))
SELECT column_name, value, count(*) AS n,
       round_even(CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM p) * 100, 0) / 100 AS percent
FROM l GROUP BY ALL
"""

PATHWAY_FREQUENCY_SQL = f"""
WITH p AS (SELECT DISTINCT code AS pathway, lower({_LS('email')}) AS e FROM uploaded_lists
           WHERE list_kind = 'pathway' AND email IS NOT NULL)
SELECT pathway, count(*) AS n,
       round_even(CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM p) * 100, 0) / 100 AS percent
FROM p GROUP BY pathway
"""

PATHWAY_MAJOR_MATRIX_SQL = f"""
WITH m AS (
  SELECT s.student_id, l.code AS pathway FROM uploaded_lists l
  JOIN students s ON lower({_LS('l.email')}) = lower({_LS('s.email')}) WHERE l.list_kind = 'pathway'),
lt AS (SELECT student_id, {_LS('maj_desc')} AS major FROM term_enrollments WHERE student_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY term_code DESC, loaded_ts DESC) = 1),
p AS (SELECT m.student_id, m.pathway, lt.major FROM m LEFT JOIN lt USING (student_id)),
majors AS (SELECT DISTINCT major FROM p WHERE major IS NOT NULL),
paths AS (SELECT DISTINCT pathway FROM p WHERE pathway IS NOT NULL),
c AS (SELECT major, pathway, count(DISTINCT student_id) AS n FROM p GROUP BY ALL)
SELECT majors.major, paths.pathway, CAST(coalesce(c.n, 0) AS BIGINT) AS students
FROM majors CROSS JOIN paths LEFT JOIN c ON c.major = majors.major AND c.pathway = paths.pathway
"""

PATHWAY_DEMOGRAPHICS_SQL = f"""
WITH {_MATCHED.replace('__KIND__', 'pathway')},
p AS (SELECT s.gender, s.race_ethnicity, s.citizenship_country, s.first_generation, s.low_income
      FROM (SELECT DISTINCT student_id FROM matched) i JOIN students s USING (student_id)),
l AS (UNPIVOT p ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c
"""

COUNCIL_MEMBERSHIP_SQL = f"""
WITH m AS (SELECT DISTINCT lower({_LS('email')}) AS email FROM uploaded_lists
           WHERE list_kind = 'pathway' AND email IS NOT NULL),
e AS (SELECT list_name, lower({_LS('email')}) AS entry FROM uploaded_lists
      WHERE list_kind = 'council_roster' AND email IS NOT NULL),
hits AS (SELECT m.email, count(DISTINCT e.list_name) AS councils FROM m JOIN e
         ON (contains(e.entry, '@') AND e.entry = m.email)
         OR (NOT contains(e.entry, '@') AND e.entry = split_part(m.email, '@', 1))
         GROUP BY m.email)
SELECT m.email, CASE WHEN coalesce(councils, 0) > 0 THEN 'Yes' ELSE 'No' END AS on_council,
       CAST(coalesce(councils, 0) AS BIGINT) AS councils
FROM m LEFT JOIN hits USING (email)
"""

CROSS_LIST_OVERLAP_SQL = f"""
WITH e AS (SELECT list_kind, lower({_LS('email')}) AS entry FROM uploaded_lists
           WHERE list_kind IN ('council_roster', 'residence_roster', 'pathway') AND email IS NOT NULL),
r AS (SELECT DISTINCT e.list_kind, s.student_id FROM e JOIN students s
      ON (contains(e.entry, '@') AND e.entry = lower({_LS('s.email')}))
      OR (NOT contains(e.entry, '@') AND e.entry = lower(s.computing_id))),
k AS (SELECT unnest(['council_roster', 'pathway', 'residence_roster']) AS kind)
SELECT a.kind AS kind_a, b.kind AS kind_b,
       (SELECT count(*) FROM r x JOIN r y USING (student_id)
        WHERE x.list_kind = a.kind AND y.list_kind = b.kind) AS students
FROM k a JOIN k b ON a.kind <= b.kind
"""

GRADUATION_FLAGS_SQL = """
WITH c AS (SELECT DISTINCT student_id FROM uploaded_lists
           WHERE list_kind = 'graduation_cohort' AND student_id IS NOT NULL),
d AS (SELECT student_id,
             CASE WHEN bool_or(completion_term_desc = '2023 Fall') THEN '2023 Fall' ELSE '2024 Spring' END AS t
      FROM degrees_conferred
      WHERE degree_level_num = 1 AND completion_term_desc IN ('2023 Fall', '2024 Spring') GROUP BY 1)
SELECT c.student_id, CASE WHEN d.t IS NULL THEN 'No' ELSE 'Yes' END AS graduated, d.t AS completion_term
FROM c LEFT JOIN d USING (student_id)
"""

DEFERRAL_LAG_SQL = """
WITH d AS (
  SELECT student_id, TRY_CAST(substr(list_name, 1, 4) AS INTEGER) AS y FROM uploaded_lists
  WHERE list_kind = 'deferral' AND student_id IS NOT NULL
    AND regexp_matches(substr(list_name, 1, 4), '^[0-9]{4}$')
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY y, list_name, row_no) = 1),
s AS (SELECT student_id, TRY_CAST(substr(term_desc, 1, 4) AS INTEGER) AS sy FROM term_enrollments
      WHERE student_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY term_code) = 1)
SELECT CAST(s.sy - d.y AS INTEGER) AS lag_years, count(DISTINCT coalesce(d.student_id, s.student_id)) AS students
FROM d FULL JOIN s USING (student_id) GROUP BY 1
"""

_TERM_ORDER = ("CAST(substr(term_desc, 1, 4) AS INTEGER) * 10 + CASE trim(substr(term_desc, 6)) "
               "WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 END")

MASKED_DEFERRALS_SQL = f"""
WITH d AS (SELECT list_name, row_no, student_id FROM uploaded_lists WHERE list_kind = 'deferral'),
r AS (SELECT student_id, dense_rank() OVER (ORDER BY student_id) AS n
      FROM (SELECT DISTINCT student_id FROM d WHERE student_id IS NOT NULL)),
t AS (SELECT student_id, term_desc FROM term_enrollments WHERE student_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY {_TERM_ORDER} NULLS LAST, term_desc) = 1)
SELECT d.list_name, d.row_no, 'Student ' || coalesce(r.n, 0) AS pseudonym, t.term_desc AS earliest_term
FROM d LEFT JOIN r USING (student_id) LEFT JOIN t USING (student_id)
"""

PSEUDONYMIZE_STUDENTS_SQL = """
SELECT student_id, 'Student ' || dense_rank() OVER (ORDER BY student_id) AS pseudonym FROM students
"""

STUDENT_REQUEST_LIST_SQL = f"""
WITH e AS (SELECT student_id, {_sql.norm('email')} AS key, list_kind, list_name FROM uploaded_lists WHERE list_kind IN {REQUEST_KINDS}),
k AS (SELECT student_id, {_sql.norm('email')} AS key FROM students WHERE contains(email, '@')
      UNION ALL SELECT student_id, {_sql.norm('computing_id')} FROM students WHERE NOT contains(computing_id, '@')),
m AS (SELECT student_id, list_kind, list_name FROM e WHERE student_id IS NOT NULL
      UNION ALL SELECT k.student_id, list_kind, list_name FROM e JOIN k USING (key) WHERE e.student_id IS NULL)
SELECT student_id, list_sort(list(DISTINCT list_kind)) AS list_kinds, count(DISTINCT list_name) AS lists FROM m GROUP BY 1
"""
