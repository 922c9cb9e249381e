"""Quality rules whose limits follow the corpus instead of fixed cut-offs.

Every text is measured once. Histograms over logarithmic bins serve as
quantile sketches: they merge by adding counts, so one pass gives the
quartiles of each measure per language and source, per language and overall.
A text is kept if every measure lies within the upper fence of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_text import CONTINUATION, SPACE, mix, range_hashes, repeated, running, shingle_hashes, text_slices, word_ranges
from .storage import landed

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS_TYPE = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"

#: Each measure, per word of the text, with the least distance between the median and its fence.
MEASURES = {"n_symbols": 0.15, "n_dup_lines": 0.03, "n_repeat_words": 0.25, "word_chars": 6.0}
#: Fences lie this many times the distance from the median to the upper quartile above the median.
REACH = 6.0
#: Ratio between the edges of a bin: quantiles are right to half of 2 percent.
GROWTH = 1.02
#: Groups with fewer texts take the limits of their language, or else of all texts.
LEAST_TEXTS = 100


def text_counts(texts: pa.Array) -> pa.Array:
    """``COUNTS`` of every whole text; repeats are judged inside one text."""
    out = np.zeros((len(COUNTS), len(texts)), np.int64)
    for first, data, offsets in text_slices(texts):
        docs = len(offsets) - 1
        starts, ends, owner = word_ranges(data, offsets)
        rows = slice(first, first + docs)
        per_text = lambda flags: np.diff(running(flags)[offsets])
        out[0, rows] = np.bincount(owner, minlength=docs)
        out[1, rows] = per_text(~SPACE[data] & ~CONTINUATION[data])
        out[2, rows] = per_text(SYMBOLS[data])

        cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
        begin, end = cuts[:-1], cuts[1:].copy()
        end -= data[end - 1] == 10
        words_before = running(~SPACE[data])
        full = words_before[end] > words_before[begin]
        begin, end = begin[full], end[full]
        line_owner = np.searchsorted(offsets, begin, "right") - 1
        _, later = repeated(range_hashes(data, begin, end) ^ mix(line_owner.astype(np.uint64)))
        out[3, rows] = np.bincount(line_owner[later], minlength=docs)

        windows, at = shingle_hashes(range_hashes(data, starts, ends), owner, 3)
        again, _ = repeated(windows ^ mix(owner[at].astype(np.uint64)))
        inside = np.zeros(len(starts), bool)
        for k in range(3):
            inside[at[again] + k] = True
        out[4, rows] = np.bincount(owner[inside], minlength=docs)
    return pa.StructArray.from_arrays([pa.array(x) for x in out], list(COUNTS))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``COUNTS``, replaced if they exist; a null text has no words."""
    counts = F.arrow_udf(text_counts, COUNTS_TYPE)
    return (docs.withColumn("__counts", counts("text"))
            .withColumns({c: F.col("__counts")[c] for c in COUNTS}).drop("__counts"))


def fences(measured: DataFrame) -> DataFrame:
    """(lang, source, one limit per measure) for every group of texts with words."""
    share = lambda name: F.col(name) / F.col("n_words")
    bins = F.array(*[F.struct(F.lit(m).alias("measure"),
                              F.when(share(m) > 0, F.floor(F.log(share(m)) / float(np.log(GROWTH)))).alias("bin"))
                     for m in MEASURES])
    counted = (measured.filter("n_words > 0").select("lang", "source", F.explode(bins).alias("b"))
               .groupBy("lang", "source", "b.measure", "b.bin").agg(F.count("*").alias("n")))
    levels = [("lang", "source"), ("lang",), ()]
    quartiles = []
    for keys in levels:
        group = [*keys, "measure"]
        merged = counted.groupBy(*group, "bin").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy(*group).orderBy(F.col("bin").asc_nulls_first()))
        total = F.sum("n").over(Window.partitionBy(*group))
        value = F.coalesce(F.exp((F.col("bin") + 0.5) * float(np.log(GROWTH))), F.lit(0.0))
        at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("value")))
        quartiles.append(merged.withColumns({"upto": upto, "total": total, "value": value})
                         .groupBy(*group).agg(at(0.5).alias("mid"), at(0.75).alias("high"), F.max("total").alias("total")))
    slack = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])
    limit = F.col("mid") + F.greatest(REACH * (F.col("high") - F.col("mid")), slack[F.col("measure")])
    wide = []
    for keys, found in zip(levels, quartiles):
        names = [f"__{len(keys)}_{m}" for m in MEASURES]
        wide.append(found.groupBy(*keys).agg(
            *[F.max(F.when((F.col("measure") == m) & (F.col("total") >= (LEAST_TEXTS if keys else 0)), limit)).alias(n)
              for m, n in zip(MEASURES, names)]))
    by_source, by_lang, overall = wide
    joined = (by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")), "left")
              .join(F.broadcast(overall), F.lit(True), "left"))
    return joined.select("s.lang", "s.source", *[F.coalesce(f"__2_{m}", f"__1_{m}", f"__0_{m}").alias(f"limit_{m}")
                                                 for m in MEASURES])


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, kept) of every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. Other texts are kept unless a measure is above its
    fence. Null languages and sources are groups of their own.
    """
    measured = landed(measure(docs.select("doc_id", "text", "lang", "source")).drop("text"), "text-counts")
    limits = fences(measured).withColumnsRenamed({"lang": "__lang", "source": "__source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("__lang"))
                           & F.col("source").eqNullSafe(F.col("__source")), "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m) <= F.col(f"limit_{m}") * F.col("n_words")
    return joined.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & F.coalesce(within, F.lit(True))).alias("kept"), "lang", "source",
                         *[f"limit_{m}" for m in MEASURES])


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    found = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *COUNTS, "base_failed", "kept")
