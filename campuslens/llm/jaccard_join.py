"""Exact join of texts with similar shingle sets, by a matrix of tokens and groups.

Two sets that are similar enough differ in few shingles. So if the shingles are
dealt by hash into more parts than that, the sets have whole parts in common.
There are enough parts to ask for several: a part with one or two shingles is
often shared by chance, and the more often, the more texts there are.
Texts are put into groups of similar ones by these parts: each meets the first
holder of its parts, and links found there make groups. What is left are links
between groups. The matrix holds the union of the rarest shingles of each group,
by size of the text. The place of a shared shingle in a text's order of rarity
bounds what the text can share with a group, and only groups within that bound
are opened for it. Every pair is confirmed on its full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from .byte_text import mix, shingle_sets
from .shingle_links import confirmed, fewer_links, links_between_groups, open_texts, shingle_lists
from .storage import landed

#: Ratio between the sizes at the edges of a class; texts of one class are dealt into equally many parts.
CLASS = 1.25
#: Bits of a token that hold the class, and with it how many tokens linked texts share.
LEVEL = 0xFF


def number_of_parts(level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(parts, of which empty in both texts at most, others equal at least) for linked sets below ``CLASS ** (level + 1)``.

    There are no parts if only equal sets link.
    """
    differing = np.floor((100 - percent) / (100 + percent) * 2 * CLASS ** (level + 1.0) + 1e-9).astype(np.int64)
    spare, equal = differing // 16 + 1, differing // 8 + 1
    return np.where(differing > 0, differing + spare + equal, 0), spare, equal


def set_parts(size: int, percent: int):
    """Arrow function: number of shingles, a 128-bit digest of the set, and its tokens.

    A text near the upper edge of its class is dealt for the next class too.
    Empty parts are tokens only of texts that have more than the spare ones.
    """
    def run(texts: pa.Array) -> pa.Array:
        n = np.zeros(len(texts), np.int64)
        digest = np.zeros((2, len(texts)), np.uint64)
        tokens, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, shingles, offsets in shingle_sets(texts, size):
            counts = np.diff(offsets)
            n[first:first + len(counts)] = counts
            rows = np.flatnonzero(counts)
            if not len(rows):
                continue
            owner = np.repeat(np.arange(len(counts)), counts)
            mixed = mix(shingles + np.uint64(1))
            digest[0, first + rows] = np.add.reduceat(mixed, offsets[rows])
            digest[1, first + rows] = np.add.reduceat(mix(mixed), offsets[rows])
            own = np.floor(np.log(np.maximum(counts, 1)) / math.log(CLASS)).astype(np.int64)
            reach = np.floor(np.log(np.maximum(counts, 1) * 100 / percent) / math.log(CLASS) + 1e-9).astype(np.int64)
            for level, there in ((own, counts > 0), (own + 1, (counts > 0) & (reach > own))):
                parts, spare, _ = number_of_parts(level, percent)
                parts = np.where(there, parts, 0)
                begin = np.cumsum(parts) - parts
                used = parts[owner] > 0
                at = owner[used]
                part = begin[at] + ((mixed[used] >> np.uint64(20)) % parts[at].astype(np.uint64)).astype(np.int64)
                content = np.zeros(int(parts.sum()), np.uint64)
                np.add.at(content, part, mixed[used])
                holder = np.repeat(np.arange(len(counts)), parts)
                empty = np.bincount(part, minlength=len(content)) == 0
                many = np.bincount(holder[empty], minlength=len(counts)) > spare
                name = (level[holder].astype(np.uint64) << np.uint64(40)) + (np.arange(len(content)) - begin[holder]).astype(np.uint64)
                kept = ~empty | many[holder]
                tokens.append((mix(content ^ mix(name)) & np.uint64(2**64 - 1 - LEVEL) | level[holder].astype(np.uint64))[kept])
                holders.append(first + holder[kept])
        holders = np.concatenate(holders)
        by_text = np.argsort(holders, kind="stable")
        ends = np.searchsorted(holders[by_text], np.arange(len(texts) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate(tokens)[by_text].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(n), *map(pa.array, digest.view(np.int64)), lists],
                                          ["n", "digest", "digest2", "tokens"])

    return F.arrow_udf(run, "struct<n: bigint, digest: bigint, digest2: bigint, tokens: array<bigint>>")


def similar_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Texts are linked if they share ``percent`` of their joint distinct
    shingles; ``component_id`` is the smallest ``doc_id`` that links lead to. Texts
    without words are linked with nothing. Rows without ``doc_id`` stay without
    ``component_id`` unless their text has a copy with one. Ids should be unique: of several texts
    under one id, only one is compared with others.
    """
    signed = landed(docs.select("doc_id", set_parts(shingle_words, percent)("text").alias("s")).select("doc_id", "s.*"),
                    "set-parts")
    # One text stands for all with the same set. Few are copies, so these are sorted out, not the others gathered.
    same = signed.filter("n > 0").groupBy("n", "digest", "digest2").agg(F.min("doc_id").alias("id"))
    copies = landed(signed.select("doc_id", "n", "digest", "digest2").join(same, ["n", "digest", "digest2"])
                    .filter("doc_id != id").select("doc_id").distinct(), "copies")
    held = (signed.filter("doc_id is not null").join(copies, "doc_id", "left_anti")
            .select(F.col("doc_id").alias("id"), F.explode("tokens").alias("token")))
    holders, own = Window.partitionBy("token"), Window.partitionBy("id", "level")
    enough = F.get(F.lit(number_of_parts(np.arange(LEVEL // 2), percent)[2].tolist()), F.col("level"))
    common = (held.select("id", "token", F.min("id").over(holders).alias("first"), F.count("*").over(holders).alias("texts"))
              .filter("texts > 1").select("id", "token", "first", F.col("token").bitwiseAND(LEVEL).cast("int").alias("level")))
    held = landed(common.withColumn("count", F.count("*").over(own)).filter(F.col("count") >= enough).drop("count"), "common-parts")
    ids = landed(held.select("id").distinct(), "open-ids")
    sets = landed(docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
                  .select("id", shingle_lists(shingle_words)("text").alias("shingles")).dropDuplicates(["id"]), "shingle-lists")

    no_nodes = held.select(F.col("id").alias("node")).limit(0)
    pairs = (held.filter("id != first").groupBy(F.col("first").alias("a"), F.col("id").alias("b"), "level").count()
             .filter(F.col("count") >= enough).select("a", "b").distinct())
    links = landed(fewer_links(confirmed(pairs, sets, percent)), "links")
    groups = connected_components(no_nodes, links).withColumnRenamed("node", "id")
    more = landed(links_between_groups(open_texts(held, groups, enough, "level"), sets, percent), "more-links")
    if not more.isEmpty():
        groups = connected_components(no_nodes, links.union(more)).withColumnRenamed("node", "id")

    classes = (same.join(groups, "id", "left").select("n", "digest", "digest2", F.coalesce("component", "id").alias("component")))
    return (signed.drop("tokens").join(classes, ["n", "digest", "digest2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def jaccard_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 85 percent of their four-word shingles."""
    return similar_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), shingle_words=4, percent=85)
