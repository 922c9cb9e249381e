"""Peer-institution comparisons from the long-form peer statistics panel.

``peer_stats`` holds one value per institution (``unit_id``), original column
header (``source_column``) and survey year.  Headers encode the measure, the
year and sometimes a programme (CIP code) and award level, so they are parsed
with regular expressions.  Institution names carry stray spaces and case, so
each unit gets one display name (its most frequent stripped name) and list
membership is decided per unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import fte, round_half_even, safe_ratio
from ..functions.text import strip_text
from ..operators.dedupe import keep_first
from ..sources.tables import Tables

# The institution the peer comparisons are made for.
HOME_INSTITUTION = "Blue Ridge State University"
# Years of the staffing-ratio comparison.
RATIO_YEARS = (2020, 2021, 2022, 2023, 2024)
# Faculty ranks reported in the salary headers 'Average salary <rank> <year>'.
SALARY_RANKS = ("Professor", "Associate Professor", "Assistant Professor", "Instructor", "All ranks")
# Programme CIP codes of the landscape report (kinesiology and exercise physiology).
LANDSCAPE_CIPS = ("31.0505", "26.0908")

_FTE_HEADER = r"^(Full|Part)-time (employees|students) ([0-9]{4})$"
_DEGREES_HEADER = r"^(.*) \(C([0-9]{4})_A(_RV)?\) ([0-9]{2}\.[0-9]{4}) (.+)$"
_PROGRAMS_HEADER = r"^Programs offered \(DEP([0-9]{4})\) ([0-9]{2}\.[0-9]{4}) (.+)$"


def unit_names(peer_stats: DataFrame) -> DataFrame:
    """(unit_id, institution_name): each unit's most frequent stripped name, ties to the smallest."""
    counts = (peer_stats.select("unit_id", strip_text("institution_name").alias("institution_name"))
              .groupBy("unit_id", "institution_name").agg(F.count(F.lit(1)).alias("n")))
    return keep_first(counts, ["unit_id"], [F.col("n").desc(), F.col("institution_name").asc()]).drop("n")


def listed_units(peer_stats: DataFrame, names: DataFrame, case_insensitive: bool = False) -> DataFrame:
    """Distinct unit_id having any stripped name in ``names`` (a one-column frame of names)."""
    def key(c):
        k = strip_text(c)
        return F.lower(k) if case_insensitive else k
    wanted = names.select(key(F.col(names.columns[0])).alias("k")).dropna().distinct()
    units = peer_stats.select("unit_id", key("institution_name").alias("k")).distinct()
    return units.join(wanted, "k").select("unit_id").distinct()


def peer_names(uploaded_lists: DataFrame) -> DataFrame:
    return uploaded_lists.filter(F.col("list_kind") == "peer_alias").select("display_name")


def unit_fte(peer_stats: DataFrame, years=RATIO_YEARS) -> DataFrame:
    """Per unit and year: staff and student FTE (full + part/3) and their rounded ratio."""
    h = F.col("source_column")
    rows = (peer_stats.filter(h.rlike(_FTE_HEADER))
            .select("unit_id", F.regexp_extract(h, _FTE_HEADER, 1).alias("load"),
                    F.regexp_extract(h, _FTE_HEADER, 2).alias("who"),
                    F.regexp_extract(h, _FTE_HEADER, 3).cast("int").alias("year"), "value")
            .filter(F.col("year").isin(*years)))

    def pick(load, who):
        return F.max(F.when((F.col("load") == load) & (F.col("who") == who), F.col("value")))

    per = rows.groupBy("unit_id", "year").agg(
        pick("Full", "employees").alias("fe"), pick("Part", "employees").alias("pe"),
        pick("Full", "students").alias("fs"), pick("Part", "students").alias("ps"))
    staff = fte("fe", "pe")
    students = fte("fs", "ps")
    return per.select("unit_id", "year", staff.alias("staff_fte"), students.alias("student_fte"),
                      round_half_even(safe_ratio(staff, students), 2).alias("ratio"))


def staffing_ratios(peer_stats: DataFrame, uploaded_lists: DataFrame,
                    focal: str = HOME_INSTITUTION) -> DataFrame:
    """Staff FTE per student FTE by unit and year, in 'peers' and 'others'; the home unit is in both."""
    peers = listed_units(peer_stats, peer_names(uploaded_lists)).withColumn("is_peer", F.lit(True))
    spark = peer_stats.sparkSession
    home = listed_units(peer_stats, spark.createDataFrame([(focal,)], "name string")) \
        .withColumn("is_home", F.lit(True))
    # both unit lists are bounded by the number of institutions in the panel
    units = (unit_names(peer_stats).join(F.broadcast(peers), "unit_id", "left")
             .join(F.broadcast(home), "unit_id", "left"))
    groups = F.filter(F.array(
        F.when(F.col("is_peer") | F.col("is_home"), F.lit("peers")),
        F.when(F.col("is_peer").isNull() | F.col("is_home"), F.lit("others"))), lambda g: g.isNotNull())
    labelled = units.select("unit_id", "institution_name", F.explode(groups).alias("peer_group"))
    out = unit_fte(peer_stats).join(labelled, "unit_id")
    return out.select("peer_group", "unit_id", "institution_name", "year", "staff_fte", "student_fte", "ratio")


def focal_ratio_rank(peer_stats: DataFrame, uploaded_lists: DataFrame,
                     focal: str = HOME_INSTITUTION) -> DataFrame:
    """Peer ratios per year with the home institution first, then by ratio (highest first)."""
    peers = staffing_ratios(peer_stats, uploaded_lists, focal).filter(F.col("peer_group") == "peers")
    home_first = F.when(F.col("institution_name") == focal, 0).otherwise(1)
    w = Window.partitionBy("year").orderBy(home_first, F.col("ratio").desc_nulls_last(),
                                           F.col("institution_name").asc(), F.col("unit_id").asc())
    return peers.select("year", F.row_number().over(w).cast("int").alias("position"),
                        "institution_name", "ratio")


def landscape_values(peer_stats: DataFrame, cips=LANDSCAPE_CIPS) -> DataFrame:
    """(unit_id, measure, cip, year, award, value) from degree and programme headers; null as 0."""
    h = F.col("source_column")
    programs = peer_stats.filter(h.rlike(_PROGRAMS_HEADER)).select(
        "unit_id", F.lit("programs").alias("measure"),
        F.regexp_extract(h, _PROGRAMS_HEADER, 2).alias("cip"),
        F.regexp_extract(h, _PROGRAMS_HEADER, 1).cast("int").alias("year"),
        F.regexp_extract(h, _PROGRAMS_HEADER, 3).alias("award"), F.lit(False).alias("revised"), "value")
    degrees = peer_stats.filter(h.rlike(_DEGREES_HEADER) & ~h.rlike(_PROGRAMS_HEADER)).select(
        "unit_id", F.lit("degrees").alias("measure"),
        F.regexp_extract(h, _DEGREES_HEADER, 4).alias("cip"),
        F.regexp_extract(h, _DEGREES_HEADER, 2).cast("int").alias("year"),
        F.regexp_extract(h, _DEGREES_HEADER, 5).alias("award"),
        (F.regexp_extract(h, _DEGREES_HEADER, 3) != "").alias("revised"), "value")
    rows = programs.unionByName(degrees).filter(F.col("cip").isin(*cips)) \
        .withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    key = ["unit_id", "measure", "cip", "year", "award"]
    # repeated headers for one unit carry one value; a revised header wins over the original
    return rows.groupBy(*key).agg(F.max_by("value", F.struct("revised", "value")).alias("value"))


def program_landscape(peer_stats: DataFrame, cips=LANDSCAPE_CIPS) -> DataFrame:
    """Degrees and programmes per institution, CIP, year and award, zero rows/columns pruned, with totals.

    The panel is institution-level (its size is institutions x headers), so
    the combination and institution sums are windows over the parsed values,
    evaluated once, instead of repeated aggregate-and-join passes.
    """
    combo = ["measure", "cip", "year", "award"]
    vals = landscape_values(peer_stats, cips)
    live = vals.withColumn("__c", F.sum("value").over(Window.partitionBy(*combo))).filter(F.col("__c") != 0)
    kept = live.withColumn("__u", F.sum("value").over(Window.partitionBy("unit_id"))).filter(F.col("__u") != 0) \
        .drop("__c", "__u")
    named = kept.join(unit_names(peer_stats), "unit_id", "left").withColumn("is_total", F.lit(False))
    totals = kept.groupBy(*combo).agg(F.sum("value").alias("value")).select(
        F.lit(None).cast("bigint").alias("unit_id"), F.lit(None).cast("string").alias("institution_name"),
        *combo, "value", F.lit(True).alias("is_total"))
    cols = ["unit_id", "institution_name", *combo, "value", "is_total"]
    return named.select(*cols).unionByName(totals.select(*cols))


def masked_salary_ranking(peer_stats: DataFrame, uploaded_lists: DataFrame, year: int = 2024,
                          ranks=SALARY_RANKS) -> DataFrame:
    """Average salary per faculty rank, institutions shown only by alias, ranked highest first."""
    pattern = r"^Average salary (.+) ([0-9]{4})$"
    h = F.col("source_column")
    salaries = (peer_stats.filter(h.rlike(pattern) & F.col("value").isNotNull())
                .select("unit_id", F.regexp_extract(h, pattern, 1).alias("rank"),
                        F.regexp_extract(h, pattern, 2).cast("int").alias("y"), "value")
                .filter((F.col("y") == year) & F.col("rank").isin(*ranks))
                .groupBy("unit_id", "rank").agg(F.max("value").alias("value")))
    aliases = keep_first(
        uploaded_lists.filter(F.col("list_kind") == "peer_alias")
        .select(F.lower(strip_text("display_name")).alias("k"), F.col("label").alias("alias"), "row_no")
        .filter(F.col("k").isNotNull()), ["k"], [F.col("row_no").asc()]).drop("row_no")
    unit_alias = (peer_stats.select("unit_id", F.lower(strip_text("institution_name")).alias("k")).distinct()
                  .join(aliases, "k")
                  .groupBy("unit_id").agg(F.min("alias").alias("alias")))
    ranked = salaries.join(unit_alias, "unit_id")
    w = Window.partitionBy("rank").orderBy(F.col("value").desc(), F.col("alias").asc(), F.col("unit_id").asc())
    return ranked.select("rank", F.row_number().over(w).cast("int").alias("position"), "alias", "value")


def staffing_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return staffing_ratios(t.peer_stats, t.uploaded_lists)


def focal_ratio_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return focal_ratio_rank(t.peer_stats, t.uploaded_lists)


def program_landscape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_landscape(Tables(spark, data_dir).peer_stats)


def masked_salary_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return masked_salary_ranking(t.peer_stats, t.uploaded_lists)


# Expected-result SQL (DuckDB) for the reports above, used by the tests.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"
_NAME = f"regexp_replace(institution_name, '^{_WS}+|{_WS}+$', '', 'g')"
_UNIT_NAMES = f"""names AS (
  SELECT unit_id, {_NAME} AS institution_name FROM peer_stats GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY count(*) DESC, {_NAME}) = 1)"""
_FTE = """fte AS (
  SELECT unit_id, CAST(regexp_extract(source_column, '([0-9]{4})$', 1) AS INTEGER) AS year,
    max(value) FILTER (WHERE source_column LIKE 'Full-time employees %') +
      max(value) FILTER (WHERE source_column LIKE 'Part-time employees %') / 3.0 AS staff_fte,
    max(value) FILTER (WHERE source_column LIKE 'Full-time students %') +
      max(value) FILTER (WHERE source_column LIKE 'Part-time students %') / 3.0 AS student_fte
  FROM peer_stats
  WHERE regexp_matches(source_column, '^(Full|Part)-time (employees|students) (2020|2021|2022|2023|2024)$')
  GROUP BY 1, 2)"""
_GROUPS = f"""peer AS (SELECT DISTINCT unit_id FROM peer_stats WHERE {_NAME} IN (
    SELECT regexp_replace(display_name, '^{_WS}+|{_WS}+$', '', 'g') FROM uploaded_lists WHERE list_kind = 'peer_alias')),
home AS (SELECT DISTINCT unit_id FROM peer_stats WHERE {_NAME} = 'Blue Ridge State University'),
grp AS (SELECT unit_id, 'peers' AS peer_group FROM peer UNION SELECT unit_id, 'peers' FROM home
        UNION SELECT unit_id, 'others' FROM names WHERE unit_id NOT IN (SELECT unit_id FROM peer)
        UNION SELECT unit_id, 'others' FROM home),
ratios AS (SELECT g.peer_group, f.unit_id, n.institution_name, f.year, f.staff_fte, f.student_fte,
                  round_even(f.staff_fte / nullif(f.student_fte, 0) * 100, 0) / 100 AS ratio
           FROM fte f JOIN grp g USING (unit_id) JOIN names n USING (unit_id))"""

STAFFING_RATIOS_SQL = f"""
WITH {_UNIT_NAMES}, {_FTE}, {_GROUPS}
SELECT * FROM ratios
"""

FOCAL_RATIO_RANK_SQL = f"""
WITH {_UNIT_NAMES}, {_FTE}, {_GROUPS}
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY
         CASE WHEN institution_name = 'Blue Ridge State University' THEN 0 ELSE 1 END,
         ratio DESC NULLS LAST, institution_name, unit_id) AS INTEGER) AS position, institution_name, ratio
FROM ratios WHERE peer_group = 'peers'
"""

PROGRAM_LANDSCAPE_SQL = f"""
WITH {_UNIT_NAMES},
raw AS (
  SELECT unit_id, 'programs' AS measure, regexp_extract(source_column, '\\) ([0-9]{{2}}\\.[0-9]{{4}}) ', 1) AS cip,
         CAST(regexp_extract(source_column, 'DEP([0-9]{{4}})', 1) AS INTEGER) AS year,
         regexp_extract(source_column, '[0-9]{{2}}\\.[0-9]{{4}} (.+)$', 1) AS award, false AS rv,
         coalesce(value, 0) AS value
  FROM peer_stats WHERE regexp_matches(source_column, '^Programs offered \\(DEP[0-9]{{4}}\\) [0-9]{{2}}\\.[0-9]{{4}} .+$')
  UNION ALL
  SELECT unit_id, 'degrees', regexp_extract(source_column, '\\) ([0-9]{{2}}\\.[0-9]{{4}}) ', 1),
         CAST(regexp_extract(source_column, '\\(C([0-9]{{4}})_A', 1) AS INTEGER),
         regexp_extract(source_column, '[0-9]{{2}}\\.[0-9]{{4}} (.+)$', 1), source_column LIKE '%_A_RV)%',
         coalesce(value, 0)
  FROM peer_stats WHERE regexp_matches(source_column, '^.* \\(C[0-9]{{4}}_A(_RV)?\\) [0-9]{{2}}\\.[0-9]{{4}} .+$')
    AND NOT starts_with(source_column, 'Programs offered (DEP')),
v AS (SELECT unit_id, measure, cip, year, award, arg_max(value, (rv, value)) AS value FROM raw
      WHERE cip IN ('31.0505', '26.0908') GROUP BY ALL),
v2 AS (SELECT * FROM v WHERE (measure, cip, year, award) IN (
         SELECT (measure, cip, year, award) FROM v GROUP BY ALL HAVING sum(value) <> 0)),
v3 AS (SELECT * FROM v2 WHERE unit_id IN (SELECT unit_id FROM v2 GROUP BY 1 HAVING sum(value) <> 0))
SELECT v3.unit_id, n.institution_name, measure, cip, year, award, value, false AS is_total
FROM v3 LEFT JOIN names n USING (unit_id)
UNION ALL
SELECT NULL, NULL, measure, cip, year, award, sum(value), true FROM v3 GROUP BY ALL
"""

MASKED_SALARY_RANKING_SQL = f"""
WITH s AS (SELECT unit_id, regexp_extract(source_column, '^Average salary (.+) 2024$', 1) AS rank, max(value) AS value
           FROM peer_stats WHERE regexp_matches(source_column, '^Average salary (.+) 2024$') AND value IS NOT NULL
           GROUP BY 1, 2),
a AS (SELECT lower(regexp_replace(display_name, '^{_WS}+|{_WS}+$', '', 'g')) AS k, label FROM uploaded_lists
      WHERE list_kind = 'peer_alias' AND display_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k ORDER BY row_no) = 1),
u AS (SELECT unit_id, min(label) AS alias FROM (SELECT DISTINCT unit_id, lower({_NAME}) AS k FROM peer_stats)
      JOIN a USING (k) GROUP BY 1)
SELECT rank, CAST(row_number() OVER (PARTITION BY rank ORDER BY value DESC, alias, unit_id) AS INTEGER) AS position,
       alias, value
FROM s JOIN u USING (unit_id)
WHERE rank IN ('Professor', 'Associate Professor', 'Assistant Professor', 'Instructor', 'All ranks')
"""
