"""Links between texts, confirmed on their full shingle sets.

Groups of similar texts are kept apart until a link joins them. Such links are
looked for by the rarest shingles of each text, so that a large group is never
expanded into all its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .byte_text import shingle_sets
from .storage import landed

#: Ratio between sizes that are told apart when groups are opened.
FINE = 1.01


def shingle_lists(size: int):
    """Arrow function: the distinct shingles of a text as numbers."""
    def run(texts: pa.Array) -> pa.Array:
        sizes, shingles = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
        for _, found, offsets in shingle_sets(texts, size):
            sizes.append(np.diff(offsets))
            shingles.append(found)
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(shingles).view(np.int64))

    return F.arrow_udf(run, "array<bigint>")


def least_shared(total: Column, percent: int) -> Column:
    """Shingles that two sets of ``total`` shingles together must share."""
    return F.ceil(total * percent / (100 + percent) - 1e-9)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the distinct pairs (a, b), those that are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size("of_a") + F.size("of_b")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(F.size(F.array_intersect("of_a", "of_b")) >= least_shared(both, percent)).select("a", "b"))


def fewer_links(links: DataFrame) -> DataFrame:
    """Links with the same components: a text with several partners keeps the first, and these are linked instead."""
    partners = links.groupBy("b").agg(F.sort_array(F.collect_set("a")).alias("all"))
    first = F.get("all", F.lit(0))
    return (partners.select(first.alias("a"), F.explode(F.concat(F.array("b"), "all")).alias("b"))
            .filter("a != b").distinct())


def open_texts(held: DataFrame, groups: DataFrame, least: int | Column = 1, *kinds: str) -> DataFrame:
    """(id, group) of the texts of which other groups hold ``least`` tokens too; ``held`` has columns token and id.

    Tokens are counted apart by the columns ``kinds`` of ``held``, on which ``least`` may depend.
    """
    placed = held.join(groups, "id", "left").select("token", "id", *kinds, F.coalesce("component", "id").alias("group"))
    split = placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    return landed(placed.join(split.select("token"), "token").groupBy("id", "group", *kinds).count()
                  .filter(F.col("count") >= least).select("id", "group").distinct(), "open-texts")


def links_between_groups(open_: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) between texts of different groups; ``open_`` has columns id and group."""
    # Every text's shingles in one order: first those that no other group has, then those with the fewest holders.
    shingles = sets.join(open_, "id").select("id", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    holders = (shingles.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("group").alias("low"), F.max("group").alias("high"))
               .filter("low != high").select("shingle", "holders"))
    ordered = (shingles.join(holders, "shingle").groupBy("id", "group", "n")
               .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("last"))
               .select("id", "group", "n", (F.col("n") - F.size("last")).alias("before"), F.posexplode("last").alias("at", "s"))
               .select("id", "group", "n", (F.col("before") + F.col("at")).alias("at"), "s.shingle"))

    # The first shingle that two texts share has all others behind it in both. The smaller text of a pair
    # stands in the matrix, and the larger one asks for the sizes that such a rest allows.
    step = lambda n: F.floor(F.log(n) / math.log(FINE)).cast("int")
    fewest = F.col("n") * percent / 100
    most = F.least("n", F.floor((F.col("n") - F.col("at")) * (100 + percent) / percent + 1e-9) - F.col("n"))
    leading = landed(ordered.filter(most >= fewest), "leading-shingles")
    members = (leading.filter(F.col("n") - F.col("at") >= least_shared(2 * F.col("n"), percent))
               .withColumn("step", step(F.col("n"))))
    matrix = members.select("shingle", "step", F.col("group").alias("other")).distinct()
    asking = leading.withColumn("step", F.explode(F.sequence(step(fewest), step(most))))
    opened = asking.join(matrix, ["shingle", "step"]).filter("group != other").select("shingle", "step", "other", F.col("id").alias("b"))
    pairs = (opened.join(members.select("shingle", "step", F.col("group").alias("other"), F.col("id").alias("a")),
                         ["shingle", "step", "other"]).select("a", "b").distinct())
    return confirmed(pairs, sets, percent)
