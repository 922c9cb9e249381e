"""Benchmark passages inside training documents, by MinHash containment search.

A document that holds 80 percent of an item's shingles lacks at most a fifth
of them. So the item's sketch, its least shingle hashes, is made one longer
than that fifth, by size of the item, and one of them must occur in the
document however long that is. The pairs found are confirmed on the full
shingle sets. An item with fewer words than a shingle is one run of its own
length, and documents are searched for runs of that length too. Everything is
plain DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import landed

SHINGLE_WORDS = 5


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for a null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of ``size`` words: letters and digits, in lower case.

    A text with fewer words has its whole sequence as its only shingle; one
    without words, or a null, has none.
    """
    # A one-element array binds the words to a name, so that they are split once and not for every shingle.
    runs = F.transform(F.array(words_of(text)), lambda w: F.when(
        F.size(w) >= size,
        F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])))
        .when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))
    return F.get(runs, F.lit(0))


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles): documents with ``percent`` of an item's distinct shingles.

    Items without words match nothing; equal items are each reported. An item of
    fewer than ``SHINGLE_WORDS`` words is found wherever its words follow each other. Spark
    sends the sketches to all executors if the written table is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
    """
    known = (items.select("item_id", F.array_distinct(shingles(F.col("text"))).alias("item"))
             .withColumn("item_shingles", F.size("item")).filter("item_shingles > 0").distinct())
    length = F.size(words_of(F.col("text")))
    short = items.select(length.alias("n")).filter((F.col("n") > 0) & (F.col("n") < SHINGLE_WORDS)).distinct()
    lengths = [SHINGLE_WORDS, *sorted(row.n for row in short.collect())]
    in_document = F.concat(*[shingles(F.col("text"), n) for n in lengths])
    may_lack = F.floor(F.col("item_shingles") * (100 - percent) / 100).cast("int")
    sketches = landed(known.select("item_id", F.explode(F.slice(F.array_sort("item"), F.lit(1), may_lack + 1)).alias("shingle")),
                      "item-sketches")
    found = (docs.select("doc_id", F.explode(in_document).alias("shingle"))
             .join(sketches, "shingle").select("doc_id", "item_id").distinct())
    candidates = landed(found, "leak-candidates")
    suspects = (docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
                .select("doc_id", in_document.alias("document")))
    shared = F.size(F.array_intersect("item", "document"))
    return (suspects.join(candidates, "doc_id").join(known, "item_id")
            .select("doc_id", "item_id", shared.alias("shared"), "item_shingles")
            .filter(100 * F.col("shared") >= percent * F.col("item_shingles")).distinct())


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` less the documents that hold a benchmark item.

    Items of fewer than ``SHINGLE_WORDS`` words remove nothing, as such phrases are common in any text.
    """
    telling = items.filter(F.size(words_of(F.col("text"))) >= SHINGLE_WORDS)
    leaks = landed(find_leaks(docs, telling).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                      read_table(spark, data_dir, "benchmark").select("item_id", "text"))
