"""Near copies by an inverted index over MinHash signatures.

Texts with equal shingle sets are one class, and one text stands for it. A
coordinate of its signature holds the least of the set under ``WIDTH`` hash
functions, so that unrelated texts hardly ever agree in one. Every coordinate,
with its value, is a term of an inverted index, kept apart by size of the text.
Texts that agree in enough of their terms must share ``SHARED`` of the rarest,
so only those are posted (the prefix); the long lists of common terms are never
merged (the skipped part).

Lists are not expanded into pairs. Each text meets the heads of its lists with
which it collides most. Texts whose lists still hold another group then meet by
their rarest shingles. The full shingle sets confirm every link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from .byte_text import PAIR, mix, shingle_sets
from .shingle_links import confirmed, fewer_links, links_between_groups, open_texts, shingle_lists
from .storage import landed

COORDINATES = 32
#: Hash functions in one coordinate.
WIDTH = 3
#: How often two texts at the limit of similarity may agree in too few coordinates.
MISSED = 1e-5
#: Collisions within the posted terms that make a pair worth comparing.
SHARED = 2
#: Heads that each text is compared with; links that need others are found by rare shingles.
HEADS = 2
#: Ratio between the sizes at the edges of a class.
SIZE_CLASS = 0.5

_RNG = np.random.default_rng(90210)
FACTORS = _RNG.integers(0, 2**31, (COORDINATES, WIDTH), np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = _RNG.integers(0, 2**32 - 1, (COORDINATES, WIDTH), np.uint32)


def least_matches(percent: int) -> int:
    """Coordinates in which two texts that share ``percent`` of their shingles agree, but for ``MISSED`` of the cases."""
    agree, below = (percent / 100) ** WIDTH, 0.0
    for matches in range(COORDINATES + 1):
        below += math.comb(COORDINATES, matches) * agree**matches * (1 - agree) ** (COORDINATES - matches)
        if below > MISSED:
            return max(matches, SHARED)
    return COORDINATES


def signatures(size: int):
    """Arrow function: number of shingles, a 128-bit digest of the set, and one term per coordinate."""
    def run(texts: pa.Array) -> pa.Array:
        n = np.zeros(len(texts), np.int64)
        digest = np.zeros((2, len(texts)), np.uint64)
        terms = np.zeros((len(texts), COORDINATES), np.uint64)
        for first, shingles, offsets in shingle_sets(texts, size):
            counts = np.diff(offsets)
            rows = first + np.flatnonzero(counts)
            n[first:first + len(counts)] = counts
            if not len(rows):
                continue
            begins = offsets[:-1][counts > 0]
            mixed = mix(shingles + np.uint64(1))
            digest[0, rows] = np.add.reduceat(mixed, begins)
            digest[1, rows] = np.add.reduceat(mix(mixed), begins)
            short = (mixed >> np.uint64(32)).astype(np.uint32)
            for j in range(COORDINATES):
                value = np.full(len(rows), j, np.uint64)
                for mask, factor in zip(MASKS[j], FACTORS[j]):
                    value = mix(value * PAIR + np.minimum.reduceat((short ^ mask) * factor, begins))
                terms[rows, j] = value
        lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES, terms.ravel().view(np.int64))
        return pa.StructArray.from_arrays([pa.array(n), *map(pa.array, digest.view(np.int64)), lists],
                                          ["n", "digest", "digest2", "terms"])

    return F.arrow_udf(run, "struct<n: bigint, digest: bigint, digest2: bigint, terms: array<bigint>>")


def posted_terms(texts: DataFrame, percent: int) -> DataFrame:
    """(token, id, n): the rarest terms of every text, less those that no text of similar size has.

    A text near the upper edge of its size class is posted in the next one too.
    """
    level = lambda size: F.floor(F.log(size) / F.log(F.lit(1 / SIZE_CLASS))).cast("int")
    classes = F.sequence(level(F.col("n")), level(F.col("n") * 100 / percent))
    terms = (texts.select("id", "n", "terms", F.explode(classes).alias("level"))
             .select("id", "n", "level", F.explode("terms").alias("term"))
             .select("id", "n", "level", F.xxhash64("term", "level").alias("token")))
    common = terms.groupBy("token").agg(F.count("*").alias("texts")).filter("texts > 1")
    shared = (terms.join(common, "token").groupBy("id", "n", "level")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("terms")))
    room = F.lit(SHARED - least_matches(percent)) + F.size("terms")
    return (shared.filter(room >= SHARED).select("id", "n", F.explode(F.slice("terms", F.lit(1), room)).alias("t"))
            .select("t.token", "id", "n"))


def pairs_with_heads(posted: DataFrame, percent: int) -> DataFrame:
    """(a, b): every text b with the heads a of its lists with which it collides most."""
    heads = posted.groupBy("token").agg(F.min(F.struct("id", "n")).alias("head"))
    fits = 100 * F.least("n", "head.n") >= percent * F.greatest("n", "head.n")
    often = (posted.join(heads, "token").filter((F.col("id") != F.col("head.id")) & fits)
             .groupBy(F.col("head.id").alias("a"), F.col("id").alias("b")).count().filter(F.col("count") >= SHARED))
    nth = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a"))
    return often.withColumn("nth", nth).filter(F.col("nth") <= HEADS).select("a", "b")


def near_copy_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Texts are linked if they share ``percent`` of their joint distinct
    shingles; ``component_id`` is the smallest ``doc_id`` that links lead to, and
    that document is kept. Texts without words are linked with nothing. Rows
    without ``doc_id`` are kept unless their text has a copy with one. Ids should
    be unique: of several texts under one id, only one is compared with others.
    """
    signed = landed(docs.select("doc_id", signatures(shingle_words)("text").alias("s")).select("doc_id", "s.*"),
                    "signatures")
    same = signed.filter("n > 0 and doc_id is not null").groupBy("n", "digest", "digest2")
    texts = landed(same.agg(F.min("doc_id").alias("id"), F.min_by("terms", "doc_id").alias("terms")), "text-classes")
    posted = landed(posted_terms(texts, percent), "posted-terms")
    ids = landed(posted.select("id").distinct(), "posted-ids")
    sets = landed(docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
                  .select("id", shingle_lists(shingle_words)("text").alias("shingles")).dropDuplicates(["id"]), "shingle-lists")

    no_nodes = texts.select(F.col("id").alias("node")).limit(0)
    links = landed(fewer_links(confirmed(pairs_with_heads(posted, percent), sets, percent)), "links")
    groups = connected_components(no_nodes, links).withColumnRenamed("node", "id")
    more = landed(links_between_groups(open_texts(posted, groups, SHARED), sets, percent), "more-links")
    if not more.isEmpty():
        groups = connected_components(no_nodes, links.union(more)).withColumnRenamed("node", "id")

    classes = (texts.join(groups, "id", "left")
               .select("n", "digest", "digest2", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (signed.drop("terms").join(classes, ["n", "digest", "digest2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept")))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their two-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"), shingle_words=2)
