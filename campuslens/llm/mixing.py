"""A training mix with target weights by source, drawn by the cube method.

A source that has to give ``r`` times its words gives every document
``floor(r)`` times and some of them once more. These are drawn with equal
inclusion probabilities such that both their number and their words stay on
target: probabilities move along the null space of the two constraints until
they are 0 or 1. Spark does this in buckets of bounded size; each leaves at most
two documents open, and they meet again in fewer buckets.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import landed

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0
NEAR = 1e-9
#: Documents of a source held back for the landing.
LANDING = 13


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_doc_ids(docs: DataFrame) -> DataFrame:
    """``docs`` where rows without ``doc_id`` have one made from their text, above all usual ones."""
    own = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", own))


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """All of ``sum(sizes)`` by weight, but nobody over ``most`` times its size; the excess is shared again."""
    targets, rest, active = [0.0] * len(sizes), float(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    while active:
        unit = rest / sum(weights[i] for i in active)
        full = [i for i in active if unit * weights[i] > most * sizes[i]]
        for i in full or active:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        active = [i for i in active if i not in set(full)]
    return targets


def fly(sizes: list[float], chances: list[float], rng: random.Random, land: bool) -> list[float]:
    """Inclusion probabilities moved to 0 or 1 with number and total size kept.

    At most two stay between. With ``land`` all are decided: some documents
    are held back from the flight, and of all ways to take or leave them and
    the last two, the one nearest to the expected size wins.
    """
    chances, open_ = list(chances), []
    between = [i for i, chance in enumerate(chances) if NEAR <= chance <= 1 - NEAR]
    held = set(rng.sample(between, min(LANDING, len(between)))) if land else set()

    def move(rows: list[int], along: list[float]) -> None:
        up = min((1 - chances[i] if u > 0 else chances[i]) / abs(u) for i, u in zip(rows, along) if u)
        down = min((chances[i] if u > 0 else 1 - chances[i]) / abs(u) for i, u in zip(rows, along) if u)
        step = up if rng.random() * (up + down) < down else -down
        for i, u in zip(rows, along):
            chances[i] += step * u
            if chances[i] < NEAR or chances[i] > 1 - NEAR:
                chances[i] = float(round(chances[i]))

    for i, chance in enumerate(chances):
        if i in held:
            continue
        if NEAR <= chance <= 1 - NEAR:
            open_.append(i)
            if len(open_) == 3:
                a, b, c = (sizes[k] for k in open_)
                move(open_, [b - c, c - a, a - b] if not a == b == c else [1, -1, 0])
                open_ = [k for k in open_ if 0 < chances[k] < 1]
        else:
            chances[i] = float(round(chance))
    if last := [*open_, *sorted(held)] if land else []:
        ways = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        off = ways - np.array([chances[i] for i in last])
        miss = np.where(np.abs(off.sum(axis=1)) < 1, np.abs(off @ np.array([sizes[i] for i in last])), np.inf)
        for i, taken in zip(last, ways[miss.argmin()]):
            chances[i] = float(taken)
    return chances


def flight(seed: str) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """:func:`fly` for the rows of one source and bucket; the only bucket of a source lands."""
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        rng = random.Random(f"{seed} {key[0]} {key[1]}")
        return group.assign(chance=fly(group["size"].tolist(), group["chance"].tolist(), rng, group["buckets"].iloc[0] == 1))

    return run


def draw(items: DataFrame, bucket_rows: int, seed: int) -> DataFrame:
    """``items`` (doc_id, source, size, chance) with every chance moved to 0 or 1."""
    decided, level = [], 0
    while True:
        # A bucket leaves two rows open at most, so every source soon fits into one and lands.
        sources = items.groupBy(F.col("source").alias("__source")).agg(F.ceil(F.count("*") / bucket_rows).alias("buckets"))
        placed = (items.join(sources, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
                  .withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(level)), "buckets")))
        moved = landed(placed.groupBy("source", "bucket").applyInPandas(flight(f"{seed} {level}"), placed.schema), "mix-flight")
        decided.append(moved.filter("chance in (0, 1)").select(*items.columns))
        left = moved.filter("chance not in (0, 1)").select(*items.columns)
        if left.isEmpty():
            break
        items, level = left, level + 1
    result = decided[0]
    for more in decided[1:]:
        result = result.union(more)
    return result


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS,
             bucket_rows: int = 20_000, seed: int = 11) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies), one row per ``doc_id``.

    Sources take ``weights`` in turn, in the order of their names with null
    last; one row per source reaches the driver. Rows that repeat a ``doc_id``
    count once, with the longest text; those without one are told apart by their
    text. Documents without words change no total and are drawn like the others;
    a source without any words gives nothing.
    """
    items = landed(with_doc_ids(docs).groupBy("doc_id").agg(F.max(F.struct(word_count(F.col("text")).alias("size"), "source")).alias("d"))
                   .select("doc_id", "d.source", "d.size"), "mix-sizes")
    sources = sorted(items.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    rows = [(r.source, r["size"], t, t / r["size"] if r["size"] else 0.0) for r, t in zip(sources, targets)]
    table = docs.sparkSession.createDataFrame(rows, "__source string, source_size long, target double, repeat double")
    planned = items.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    whole = F.floor(F.col("repeat") + NEAR)
    drawn = draw(planned.select("doc_id", "source", F.col("size").cast("double").alias("size"),
                                F.greatest(F.col("repeat") - whole, F.lit(0.0)).alias("chance")), bucket_rows, seed)
    return (planned.join(drawn.select("doc_id", "chance"), "doc_id")
            .select("doc_id", "source", "size", "source_size", "target", (whole + F.col("chance")).cast("int").alias("copies")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every document as often as :func:`plan_mix` takes it."""
    docs = with_doc_ids(docs)
    copies = plan_mix(docs, **options).filter("copies > 0").select("doc_id", F.col("copies").alias("__copies"))
    return (docs.dropDuplicates(["doc_id"]).join(copies, "doc_id")
            .withColumn("__nth", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    plan = plan_mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source")
