"""Class-size band movement between two fall terms.

A class is its trimmed title (case kept); its band in a term is the highest
ranked band among its sections.  From the per-class bands of two terms the
reports derive the transition matrix, a grew/shrank/unchanged summary, the top
movers, net movement per band, a side-by-side pivot and the per-term
distribution.  Band ranks come from the band list, not from text order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.categories import CLASS_SIZE_BANDS, category_rank, level_at
from ..functions.numeric import round_half_even
from ..functions.text import strip_text
from ..operators.transitions import change_summary, net_movement, pair_periods, transition_matrix
from ..sources.tables import Tables

# The two fall terms compared by default.
BEFORE_TERM = 1238
AFTER_TERM = 1248


def class_bands(class_sections: DataFrame, bands: Sequence[str] = CLASS_SIZE_BANDS) -> DataFrame:
    """(class_title, term_code, band, band_rank): the highest listed band per class and term."""
    rank = category_rank("class_size_band", bands, unknown_last=False)
    per = (class_sections
           .select(strip_text("class_title").alias("class_title"), "term_code", rank.alias("r"))
           .filter(F.col("class_title").isNotNull() & F.col("r").isNotNull())
           .groupBy("class_title", "term_code").agg(F.max("r").alias("band_rank")))
    return per.withColumn("band", level_at("band_rank", bands))


def band_pairs(class_sections: DataFrame, before: int = BEFORE_TERM, after: int = AFTER_TERM,
               bands: Sequence[str] = CLASS_SIZE_BANDS) -> DataFrame:
    """Classes with a band in both terms: (class_title, before, after)."""
    cb = class_bands(class_sections.filter(F.col("term_code").isin(before, after)), bands)
    return pair_periods(cb, "class_title", "term_code", "band", before, after)


def class_size_transition_matrix(class_sections: DataFrame, before: int = BEFORE_TERM,
                                 after: int = AFTER_TERM) -> DataFrame:
    return transition_matrix(band_pairs(class_sections, before, after), CLASS_SIZE_BANDS)


def class_size_change_summary(class_sections: DataFrame, before: int = BEFORE_TERM,
                              after: int = AFTER_TERM) -> DataFrame:
    return change_summary(band_pairs(class_sections, before, after), CLASS_SIZE_BANDS)


def class_size_net_movement(class_sections: DataFrame, before: int = BEFORE_TERM,
                            after: int = AFTER_TERM) -> DataFrame:
    return net_movement(band_pairs(class_sections, before, after), CLASS_SIZE_BANDS)


def class_size_top_movers(class_sections: DataFrame, before: int = BEFORE_TERM,
                          after: int = AFTER_TERM, k: int = 20) -> DataFrame:
    """The ``k`` largest band gains and losses (a top-k report: the limit is the feature)."""
    pairs = band_pairs(class_sections, before, after)
    change = (category_rank("after", CLASS_SIZE_BANDS) - category_rank("before", CLASS_SIZE_BANDS)).cast("int")
    moved = pairs.select("class_title", F.col("before").alias("before_band"),
                         F.col("after").alias("after_band"), change.alias("change"))

    def top(direction: str, cond, order) -> DataFrame:
        rows = moved.filter(cond).orderBy(*order).limit(k)
        # at most k rows reach this window, so the single window partition is bounded
        pos = F.row_number().over(Window.orderBy(*order))
        return rows.select(F.lit(direction).alias("direction"), pos.cast("int").alias("position"),
                           "class_title", "before_band", "after_band", "change")

    gains = top("gain", F.col("change") > 0, [F.col("change").desc(), F.col("class_title").asc()])
    losses = top("loss", F.col("change") < 0, [F.col("change").asc(), F.col("class_title").asc()])
    return gains.unionByName(losses)


def class_band_pivot(class_sections: DataFrame, before: int = BEFORE_TERM,
                     after: int = AFTER_TERM) -> DataFrame:
    """One row per class banded in either term, the two bands side by side."""
    cb = class_bands(class_sections.filter(F.col("term_code").isin(before, after)))
    pairs = pair_periods(cb, "class_title", "term_code", "band", before, after, how="full")
    return pairs.select("class_title", F.col("before").alias(f"band_{before}"),
                        F.col("after").alias(f"band_{after}"))


def class_size_distribution(class_sections: DataFrame,
                            bands: Sequence[str] = CLASS_SIZE_BANDS) -> DataFrame:
    """Classes per band and term with the band's percent of the term (one decimal).

    One aggregate per term counts every band at once, so empty bands come out
    as zeros without building a term-by-band grid.
    """
    cb = class_bands(class_sections, bands)
    counts = cb.groupBy("term_code").agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col("band_rank") == i).alias(f"b{i}") for i in range(1, len(bands) + 1)])
    stacked = F.stack(F.lit(len(bands)), *[x for i, b in enumerate(bands, 1)
                                          for x in (F.lit(b), F.col(f"b{i}"))])
    longf = counts.select("term_code", "__total", stacked.alias("band", "classes"))
    return longf.select("term_code", "band", F.col("classes").cast("bigint").alias("classes"),
                        round_half_even(F.col("classes") * 100.0 / F.col("__total"), 1).alias("percent"))


def class_size_transition_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_size_transition_matrix(Tables(spark, data_dir).class_sections)


def class_size_change_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_size_change_summary(Tables(spark, data_dir).class_sections)


def class_size_net_movement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_size_net_movement(Tables(spark, data_dir).class_sections)


def class_size_top_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_size_top_movers(Tables(spark, data_dir).class_sections)


def class_band_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_band_pivot(Tables(spark, data_dir).class_sections)


def class_size_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_size_distribution(Tables(spark, data_dir).class_sections)


# Expected-result SQL (DuckDB) for the reports above, used by the tests.
_BANDS_SQL = "['-', '2-9', '10-19', '20-29', '30-39', '40-49', '50-99', '100+']"
_CLASS_BANDS_CTE = f"""
bands AS (
  SELECT regexp_replace(class_title, '^\\s+|\\s+$', '', 'g') AS class_title, term_code,
         max(list_position({_BANDS_SQL}, class_size_band)) AS r
  FROM class_sections
  WHERE class_title IS NOT NULL AND class_size_band IN ('-', '2-9', '10-19', '20-29', '30-39', '40-49', '50-99', '100+')
  GROUP BY 1, 2),
pairs AS (
  SELECT b.class_title, b.r AS rb, a.r AS ra
  FROM bands b JOIN bands a ON a.class_title = b.class_title
  WHERE b.term_code = 1238 AND a.term_code = 1248)
"""

CLASS_SIZE_TRANSITION_MATRIX_SQL = f"""
WITH {_CLASS_BANDS_CTE},
grid AS (SELECT f.r AS rf, t.r AS rt FROM range(1, 9) f(r), range(1, 9) t(r))
SELECT {_BANDS_SQL}[g.rf] AS from_band, {_BANDS_SQL}[g.rt] AS to_band,
       CAST(count(p.class_title) AS BIGINT) AS classes
FROM grid g LEFT JOIN pairs p ON p.rb = g.rf AND p.ra = g.rt
GROUP BY g.rf, g.rt
"""

CLASS_SIZE_CHANGE_SUMMARY_SQL = f"""
WITH {_CLASS_BANDS_CTE}
SELECT CAST(count(*) AS BIGINT) AS classes,
       CAST(count(*) FILTER (WHERE ra > rb) AS BIGINT) AS grew,
       CAST(count(*) FILTER (WHERE ra < rb) AS BIGINT) AS shrank,
       CAST(count(*) FILTER (WHERE ra = rb) AS BIGINT) AS unchanged,
       count(*) FILTER (WHERE ra > rb) / nullif(count(*), 0) AS grew_share,
       count(*) FILTER (WHERE ra < rb) / nullif(count(*), 0) AS shrank_share,
       count(*) FILTER (WHERE ra = rb) / nullif(count(*), 0) AS unchanged_share
FROM pairs
"""

CLASS_SIZE_NET_MOVEMENT_SQL = f"""
WITH {_CLASS_BANDS_CTE}
SELECT {_BANDS_SQL}[g.r] AS band,
       CAST((SELECT count(*) FROM pairs WHERE rb = g.r) AS BIGINT) AS before,
       CAST((SELECT count(*) FROM pairs WHERE ra = g.r) AS BIGINT) AS after,
       CAST((SELECT count(*) FROM pairs WHERE ra = g.r) - (SELECT count(*) FROM pairs WHERE rb = g.r) AS BIGINT) AS net
FROM range(1, 9) g(r)
"""

CLASS_SIZE_TOP_MOVERS_SQL = f"""
WITH {_CLASS_BANDS_CTE},
moves AS (SELECT class_title, {_BANDS_SQL}[rb] AS before_band, {_BANDS_SQL}[ra] AS after_band,
                 CAST(ra - rb AS INTEGER) AS change FROM pairs),
ranked AS (
  SELECT 'gain' AS direction, CAST(row_number() OVER (ORDER BY change DESC, class_title) AS INTEGER) AS position, *
  FROM moves WHERE change > 0
  UNION ALL
  SELECT 'loss', CAST(row_number() OVER (ORDER BY change ASC, class_title) AS INTEGER), *
  FROM moves WHERE change < 0)
SELECT direction, position, class_title, before_band, after_band, change FROM ranked WHERE position <= 20
"""

CLASS_BAND_PIVOT_SQL = f"""
WITH {_CLASS_BANDS_CTE}
SELECT coalesce(b.class_title, a.class_title) AS class_title,
       {_BANDS_SQL}[b.r] AS band_1238, {_BANDS_SQL}[a.r] AS band_1248
FROM (SELECT * FROM bands WHERE term_code = 1238) b
FULL JOIN (SELECT * FROM bands WHERE term_code = 1248) a ON a.class_title = b.class_title
"""

CLASS_SIZE_DISTRIBUTION_SQL = f"""
WITH {_CLASS_BANDS_CTE},
terms AS (SELECT term_code, count(*) AS total FROM bands GROUP BY 1)
SELECT t.term_code, {_BANDS_SQL}[g.r] AS band,
       CAST(count(b.class_title) AS BIGINT) AS classes,
       round_even(CAST(count(b.class_title) AS DOUBLE) * 100.0 / t.total * 10, 0) / 10 AS percent
FROM terms t CROSS JOIN range(1, 9) g(r)
LEFT JOIN bands b ON b.term_code = t.term_code AND b.r = g.r
GROUP BY t.term_code, g.r, t.total
"""
