"""State-reporting edit-error downloads: landing, key checks, diffs and carried notes.

``error_rows`` holds rows of several downloads (``download_tag``), each split
into sections by error code.  A row's identity is (err_code, socsec1,
state_id, field_values) with nulls equal: comments, assignees, the agency row
key ``fakeyint`` (which changes every download), ids and times are ignored.
An edited row is therefore one identity gone and one new.  The student key
``socsec1`` only attaches notes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.columns import format_summary, thousands
from ..operators.dedupe import flag_duplicates, keep_first
from ..operators.match import left_join_keyed
from ..session import work_dir
from ..sources import commits
from ..sources.sinks import read_back, write_sections, write_table
from ..sources.tables import Tables

IDENTITY = ("err_code", "socsec1", "state_id", "field_values")
# The two downloads compared by default: the previous and the newest.
OLD_TAG = "2024-11-04"
NEW_TAG = "2024-12-02"
NOTE_SEPARATOR = " | "


def land_downloads(error_rows: DataFrame, path: str) -> DataFrame:
    """Write rows unchanged, one folder per download and error code, and return all downloads landed so far.

    Every load is a folder of its own, and a download is read from its newest
    load alone. Reloading it thus replaces all of its sections, those that
    it no longer has included, and leaves other downloads untouched.
    """
    spark = error_rows.sparkSession
    load, attempt = max(commits.committed(spark, path), default=-1) + 1, commits.new_attempt()
    write_table(error_rows, f"{path}/load={load}/attempt={attempt}", partition_by=("download_tag", "err_code"))
    commits.commit(spark, path, load, attempt)
    schema = StructType([*error_rows.schema, StructField("load", LongType()), StructField("attempt", StringType())])
    landed = (spark.read.schema(schema).parquet(path)
              .filter(F.col("attempt").isin(list(commits.committed(spark, path).values()))))
    newest = landed.groupBy(F.col("download_tag").alias("tag")).agg(F.max("load").alias("newest"))
    return (landed.join(newest, F.col("download_tag").eqNullSafe(F.col("tag")) & (F.col("load") == F.col("newest")),
                        "left_semi").select(*error_rows.columns))


def section_key_report(error_rows: DataFrame) -> DataFrame:
    """Per download and error code: rows, rows missing the key, repeated keys, and whether keyed."""
    per_key = error_rows.groupBy("download_tag", "err_code", "socsec1").agg(F.count(F.lit(1)).alias("n"))
    out = per_key.groupBy("download_tag", "err_code").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("socsec1").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("key_missing"),
        F.coalesce(F.sum(F.when(F.col("socsec1").isNotNull(), F.col("n") - 1)), F.lit(0)).cast("bigint")
        .alias("key_repeated"))
    return out.withColumn("keyed", (F.col("key_missing") == 0) & (F.col("key_repeated") == 0))


def error_download_sections(error_rows: DataFrame, out_dir: str) -> DataFrame:
    landed = land_downloads(error_rows, f"{out_dir}/sections")
    return section_key_report(landed)


def flag_duplicate_error_keys(error_rows: DataFrame) -> DataFrame:
    """Every row, marked when its non-null student key repeats within its download and code."""
    rows = error_rows.select("error_row_id", "download_tag", "err_code", "socsec1")
    return flag_duplicates(rows, ["download_tag", "err_code", "socsec1"], "duplicated")


def presence(error_rows: DataFrame, old: str, new: str) -> DataFrame:
    """One row per identity of either download with ``in_old`` / ``in_new`` flags."""
    tag = F.col("download_tag")
    return (error_rows.filter(tag.isin(old, new))
            .groupBy(*IDENTITY)
            .agg(F.max(tag == old).alias("in_old"), F.max(tag == new).alias("in_new")))


def downloads_equal(error_rows: DataFrame, old: str = OLD_TAG, new: str = NEW_TAG) -> DataFrame:
    """Per error code: whether both downloads hold the same multiset of identities."""
    tag = F.col("download_tag")
    counts = (error_rows.filter(tag.isin(old, new)).groupBy(*IDENTITY)
              .agg(F.count_if(tag == old).alias("n_old"), F.count_if(tag == new).alias("n_new")))
    return counts.groupBy("err_code").agg(F.bool_and(F.col("n_old") == F.col("n_new")).alias("equal"))


def error_change_counts(error_rows: DataFrame, old: str = OLD_TAG, new: str = NEW_TAG) -> DataFrame:
    """Per error code: distinct identities gone, persisting and new."""
    p = presence(error_rows, old, new)
    return p.groupBy("err_code").agg(
        F.count_if(F.col("in_old") & ~F.col("in_new")).alias("gone"),
        F.count_if(F.col("in_old") & F.col("in_new")).alias("persisting"),
        F.count_if(~F.col("in_old") & F.col("in_new")).alias("new"))


def error_lifecycle(error_rows: DataFrame) -> DataFrame:
    """One row per identity over all downloads: when it appeared, when it was fixed and whether it came back.

    Downloads are ordered by tag. Each identity keeps the set of its downloads,
    so one aggregate tells gaps from lasting errors; the list of all tags has one entry per download.
    """
    tags = sorted(r[0] for r in error_rows.select("download_tag").distinct().collect() if r[0] is not None)
    all_tags = F.array(*map(F.lit, tags)).cast("array<string>")
    place = lambda tag: F.array_position(all_tags, tag)
    held = (error_rows.filter(F.col("download_tag").isNotNull()).groupBy(*IDENTITY)
            .agg(F.array_sort(F.collect_set("download_tag")).alias("held")))
    first, last = F.get("held", F.lit(0)), F.get("held", F.size("held") - 1)
    return held.select(*IDENTITY, first.alias("first_download"), last.alias("last_download"),
                       F.size("held").cast("bigint").alias("downloads"), (place(last) == len(tags)).alias("open"),
                       F.get(all_tags, place(last).cast("int")).alias("fixed_in"),
                       (F.size("held") < place(last) - place(first) + 1).alias("reopened"))


def joined_notes(values: Column) -> Column:
    """Distinct non-null notes sorted and joined; null when there are none."""
    s = F.array_sort(F.collect_set(values))
    return F.when(F.size(s) > 0, F.array_join(s, NOTE_SEPARATOR))


def notes_by_key(error_rows: DataFrame, tags, name: str) -> DataFrame:
    """(err_code, socsec1, name): joined comments of the given downloads per code and student key."""
    return (error_rows.filter(F.col("download_tag").isin(*tags) & F.col("socsec1").isNotNull())
            .groupBy("err_code", "socsec1").agg(joined_notes(F.col("comments")).alias(name)))


def error_change_log(error_rows: DataFrame, old: str = OLD_TAG, new: str = NEW_TAG) -> DataFrame:
    """Distinct identities of the new download, marked new or not, with both versions' comments."""
    p = presence(error_rows, old, new).filter(F.col("in_new"))
    p = p.withColumn("new_error", F.when(F.col("in_old"), "No").otherwise("Yes")).drop("in_old", "in_new")
    notes = (notes_by_key(error_rows, [old], "old_comments")
             .join(notes_by_key(error_rows, [new], "new_comments"), ["err_code", "socsec1"], "full"))
    out = left_join_keyed(p, notes, ["err_code", "socsec1"])
    return out.select(*IDENTITY, "new_error", "old_comments", "new_comments")


def write_change_log(change_log: DataFrame, path: str) -> DataFrame:
    """Land the change log with one section (folder) per error code."""
    write_sections(change_log, path, ["err_code"])
    return read_back(change_log, path)


def error_section_status(error_rows: DataFrame, old: str = OLD_TAG, new: str = NEW_TAG) -> DataFrame:
    """Per error code: Complete, New Error or Recurring error, with the old download's usual assignee."""
    p = presence(error_rows, old, new)
    sizes = p.groupBy("err_code").agg(F.count_if("in_old").alias("rows_old"),
                                      F.count_if("in_new").alias("rows_new"))
    assignees = (error_rows.filter((F.col("download_tag") == old) & F.col("assigned_to").isNotNull())
                 .groupBy("err_code", "assigned_to").agg(F.count(F.lit(1)).alias("n")))
    top = keep_first(assignees, ["err_code"], [F.col("n").desc(), F.col("assigned_to").asc()]).drop("n")
    status = (F.when(F.col("rows_new") == 0, "Complete").when(F.col("rows_old") == 0, "New Error")
              .otherwise("Recurring error"))
    return (sizes.join(top, "err_code", "left")
            .select("err_code", status.alias("status"), "assigned_to", "rows_old", "rows_new"))


def error_change_summary(error_rows: DataFrame, old: str = OLD_TAG, new: str = NEW_TAG) -> DataFrame:
    """Cover-sheet line per error code: status, assignee, counts and a summary sentence."""
    counts = error_change_counts(error_rows, old, new)
    status = error_section_status(error_rows, old, new).select("err_code", "status", "assigned_to")
    out = status.join(counts, "err_code")
    sentence = format_summary("%s new, %s persisting and %s resolved rows",
                              thousands(F.col("new")), thousands(F.col("persisting")), thousands(F.col("gone")))
    return out.select(F.col("err_code").alias("section"), "err_code", "status", "assigned_to",
                      "gone", "persisting", "new", sentence.alias("summary"))


def carry_annotations(error_rows: DataFrame, newest: str = NEW_TAG) -> DataFrame:
    """Rows of the newest download with comments and the latest assignee of earlier downloads."""
    earlier = error_rows.filter((F.col("download_tag") < newest) & F.col("socsec1").isNotNull())
    recency = F.when(F.col("assigned_to").isNotNull(),
                     F.struct((-F.unix_micros("downloaded_ts")).alias("t"), F.col("error_row_id").alias("i")))
    prior = earlier.groupBy("err_code", "socsec1").agg(
        joined_notes(F.col("comments")).alias("prior_comments"),
        F.min_by("assigned_to", recency).alias("prior_assignee"))
    rows = error_rows.filter(F.col("download_tag") == newest).select(
        "error_row_id", "err_code", "socsec1", "comments")
    return left_join_keyed(rows, prior, ["err_code", "socsec1"]).select(
        "error_row_id", "err_code", "socsec1", "comments", "prior_comments", "prior_assignee")


def error_download_sections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_download_sections(Tables(spark, data_dir).error_rows, work_dir(spark, "error_download_sections"))


def flag_duplicate_error_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_duplicate_error_keys(Tables(spark, data_dir).error_rows)


def downloads_equal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return downloads_equal(Tables(spark, data_dir).error_rows)


def error_change_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_change_counts(Tables(spark, data_dir).error_rows)


def error_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_lifecycle(Tables(spark, data_dir).error_rows)


def error_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = error_change_log(Tables(spark, data_dir).error_rows)
    return write_change_log(log, f"{work_dir(spark, 'error_change_log')}/change_log")


def error_section_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_section_status(Tables(spark, data_dir).error_rows)


def error_change_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_change_summary(Tables(spark, data_dir).error_rows)


def carry_annotations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carry_annotations(Tables(spark, data_dir).error_rows)


# Expected-result SQL (DuckDB) for the reports above, used by the tests.
_PRESENCE = """p AS (
  SELECT err_code, socsec1, state_id, field_values, bool_or(download_tag = '2024-11-04') AS o,
         bool_or(download_tag = '2024-12-02') AS n
  FROM error_rows WHERE download_tag IN ('2024-11-04', '2024-12-02') GROUP BY ALL)"""

ERROR_DOWNLOAD_SECTIONS_SQL = """
WITH k AS (SELECT download_tag, err_code, socsec1, count(*) AS n FROM error_rows GROUP BY ALL)
SELECT download_tag, err_code, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE socsec1 IS NULL), 0) AS BIGINT) AS key_missing,
       CAST(coalesce(sum(n - 1) FILTER (WHERE socsec1 IS NOT NULL), 0) AS BIGINT) AS key_repeated,
       coalesce(sum(n) FILTER (WHERE socsec1 IS NULL), 0) = 0
         AND coalesce(sum(n - 1) FILTER (WHERE socsec1 IS NOT NULL), 0) = 0 AS keyed
FROM k GROUP BY ALL
"""

FLAG_DUPLICATE_ERROR_KEYS_SQL = """
SELECT error_row_id, download_tag, err_code, socsec1,
       socsec1 IS NOT NULL AND count(*) OVER (PARTITION BY download_tag, err_code, socsec1) > 1 AS duplicated
FROM error_rows
"""

DOWNLOADS_EQUAL_SQL = """
WITH c AS (SELECT err_code, socsec1, state_id, field_values,
                  count(*) FILTER (WHERE download_tag = '2024-11-04') AS a,
                  count(*) FILTER (WHERE download_tag = '2024-12-02') AS b
           FROM error_rows WHERE download_tag IN ('2024-11-04', '2024-12-02') GROUP BY ALL)
SELECT err_code, bool_and(a = b) AS equal FROM c GROUP BY err_code
"""

ERROR_CHANGE_COUNTS_SQL = f"""
WITH {_PRESENCE}
SELECT err_code, count(*) FILTER (WHERE o AND NOT n) AS gone, count(*) FILTER (WHERE o AND n) AS persisting,
       count(*) FILTER (WHERE n AND NOT o) AS new
FROM p GROUP BY err_code
"""

_NOTES = """(SELECT err_code, socsec1, nullif(array_to_string(list_sort(list_distinct(list(comments))), ' | '), '')
                AS c FROM error_rows WHERE download_tag = '{tag}' AND socsec1 IS NOT NULL GROUP BY ALL)"""

ERROR_CHANGE_LOG_SQL = f"""
WITH {_PRESENCE}
SELECT p.err_code, p.socsec1, p.state_id, p.field_values, CASE WHEN p.o THEN 'No' ELSE 'Yes' END AS new_error,
       oc.c AS old_comments, nc.c AS new_comments
FROM p LEFT JOIN {_NOTES.format(tag='2024-11-04')} oc ON oc.err_code = p.err_code AND oc.socsec1 = p.socsec1
LEFT JOIN {_NOTES.format(tag='2024-12-02')} nc ON nc.err_code = p.err_code AND nc.socsec1 = p.socsec1
WHERE p.n
"""

ERROR_SECTION_STATUS_SQL = f"""
WITH {_PRESENCE},
s AS (SELECT err_code, count(*) FILTER (WHERE o) AS rows_old, count(*) FILTER (WHERE n) AS rows_new
      FROM p GROUP BY 1),
a AS (SELECT err_code, assigned_to FROM error_rows WHERE download_tag = '2024-11-04' AND assigned_to IS NOT NULL
      GROUP BY err_code, assigned_to QUALIFY row_number() OVER (PARTITION BY err_code ORDER BY count(*) DESC, assigned_to) = 1)
SELECT s.err_code, CASE WHEN rows_new = 0 THEN 'Complete' WHEN rows_old = 0 THEN 'New Error'
                        ELSE 'Recurring error' END AS status, a.assigned_to, rows_old, rows_new
FROM s LEFT JOIN a USING (err_code)
"""

CARRY_ANNOTATIONS_SQL = """
WITH e AS (SELECT * FROM error_rows WHERE download_tag < '2024-12-02' AND socsec1 IS NOT NULL),
c AS (SELECT err_code, socsec1, nullif(array_to_string(list_sort(list_distinct(list(comments))), ' | '), '') AS pc
      FROM e GROUP BY ALL),
a AS (SELECT err_code, socsec1, assigned_to FROM e WHERE assigned_to IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY err_code, socsec1 ORDER BY downloaded_ts DESC, error_row_id) = 1)
SELECT r.error_row_id, r.err_code, r.socsec1, r.comments, c.pc AS prior_comments, a.assigned_to AS prior_assignee
FROM error_rows r LEFT JOIN c ON c.err_code = r.err_code AND c.socsec1 = r.socsec1
LEFT JOIN a ON a.err_code = r.err_code AND a.socsec1 = r.socsec1
WHERE r.download_tag = '2024-12-02'
"""

ERROR_CHANGE_SUMMARY_SQL = f"""
WITH {_PRESENCE},
c AS (SELECT err_code, count(*) FILTER (WHERE o AND NOT n) AS gone, count(*) FILTER (WHERE o AND n) AS persisting,
             count(*) FILTER (WHERE n AND NOT o) AS new FROM p GROUP BY 1),
a AS (SELECT err_code, assigned_to FROM error_rows WHERE download_tag = '2024-11-04' AND assigned_to IS NOT NULL
      GROUP BY err_code, assigned_to QUALIFY row_number() OVER (PARTITION BY err_code ORDER BY count(*) DESC, assigned_to) = 1)
SELECT substr(c.err_code, 1, 31) AS section, c.err_code,
       CASE WHEN persisting + new = 0 THEN 'Complete' WHEN persisting + gone = 0 THEN 'New Error'
            ELSE 'Recurring error' END AS status, a.assigned_to, gone, persisting, new,
       format('{{:,}} new, {{:,}} persisting and {{:,}} resolved rows', new, persisting, gone) AS summary
FROM c LEFT JOIN a USING (err_code)
"""

ERROR_LIFECYCLE_SQL = """
WITH tags AS (SELECT download_tag, row_number() OVER (ORDER BY download_tag) AS pos,
                     lead(download_tag) OVER (ORDER BY download_tag) AS following
              FROM (SELECT DISTINCT download_tag FROM error_rows)),
held AS (SELECT DISTINCT err_code, socsec1, state_id, field_values, download_tag FROM error_rows),
e AS (SELECT err_code, socsec1, state_id, field_values, min(pos) AS a, max(pos) AS b, count(*) AS downloads
      FROM held JOIN tags USING (download_tag) GROUP BY ALL)
SELECT err_code, socsec1, state_id, field_values, f.download_tag AS first_download, l.download_tag AS last_download,
       downloads, l.following IS NULL AS open, l.following AS fixed_in, downloads < b - a + 1 AS reopened
FROM e JOIN tags f ON f.pos = a JOIN tags l ON l.pos = b
"""
