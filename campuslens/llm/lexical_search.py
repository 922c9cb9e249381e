"""Ranked lexical search with a trie of documents.

Every document is reduced to the terms that some item asks for, most frequent
term first, so that documents of one kind share their first terms and lie side
by side in a trie. A subtree knows the highest count of each term and the
smallest length factor in it; these bound the score of all its documents, and
a depth-first walk enters it only for items that it can still serve. Tasks
keep the best documents of their own part, and one ranking joins them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import read_table
from .byte_text import SPACE, range_hashes, text_slices, word_ranges
from .storage import landed

#: Items are searched together until their terms times their number exceed this; the rest follow in further passes.
CELLS = 4_000_000
#: Documents below which a subtree is not divided further.
LEAF = 64
NO_ID = 2**63 - 1

#: Letters, digits and all bytes of other scripts belong to terms; A to Z are lower-cased.
TERM_BYTES = np.full(256, 0x20, np.uint8)
for _low, _high, _shift in ((0x30, 0x3A, 0), (0x41, 0x5B, 32), (0x61, 0x7B, 0), (0x80, 0x100, 0)):
    TERM_BYTES[_low:_high] = np.arange(_low, _high) + _shift
assert SPACE[0x20]


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, hash of every term, its row) slice by slice."""
    for first, data, offsets in text_slices(texts):
        data = TERM_BYTES[data]
        starts, ends, owner = word_ranges(data, offsets)
        yield first, len(offsets) - 1, range_hashes(data, starts, ends), owner


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """(item ids, term counts) of items that fit into one pass."""
    ids, terms, known = [], [], set()
    for row in items.toLocalIterator():
        own = Counter(h for _, _, hashes, _ in term_hashes(pa.array([row.text], pa.string())) for h in hashes.tolist())
        if ids and len(known | own.keys()) * (len(ids) + 1) > CELLS:
            yield ids, terms
            ids, terms, known = [], [], set()
        ids.append(row.item_id)
        terms.append(own)
        known |= own.keys()
    if ids:
        yield ids, terms


def restricted_vectors(wanted: np.ndarray):
    """Arrow function: number of terms of a text, and which of the sorted ``wanted`` ones it has how often."""
    def run(texts: pa.Array) -> pa.Array:
        n, size = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        terms, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, rows, hashes, owner in term_hashes(texts):
            n[first:first + rows] = np.bincount(owner, minlength=rows)
            place = np.searchsorted(wanted, hashes)
            found = wanted[np.minimum(place, len(wanted) - 1)] == hashes
            keys, often = np.unique(owner[found] * len(wanted) + place[found], return_counts=True)
            size[first:first + rows] = np.bincount(keys // len(wanted), minlength=rows)
            terms.append(keys % len(wanted))
            counts.append(often)
        ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(part).astype(np.int32)) for part in (terms, counts)]
        return pa.StructArray.from_arrays([pa.array(n), *lists], ["n", "terms", "counts"])

    return F.arrow_udf(run, "struct<n: bigint, terms: array<int>, counts: array<int>>")


def saturation(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What one unit of a term's weight adds to the score; it rises with the count and falls with the length factor."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


def subtrees(vectors: list[np.ndarray]) -> list[tuple[int, int, int]]:
    """(first document, end, parent) of every subtree in depth-first order; ``vectors`` are sorted.

    Small neighbouring subtrees are taken together, so that few are left with less than ``LEAF`` documents.
    """
    nodes, ahead = [], [(0, len(vectors), 0, -1)]
    while ahead:
        low, high, depth, parent = ahead.pop()
        nodes.append((low, high, parent))
        if depth is None or high - low <= LEAF:
            continue
        first, last = vectors[low], vectors[high - 1]
        while len(first) > depth and len(last) > depth and first[depth] == last[depth]:
            depth += 1
        if len(last) <= depth:
            continue
        at = np.array([v[depth] if len(v) > depth else -1 for v in vectors[low:high]])
        cuts = [low, *(low + np.flatnonzero(np.diff(at)) + 1), high]
        children, begin = [], low
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start >= LEAF:
                if begin < start:
                    children.append((begin, start, None, len(nodes) - 1))
                children.append((start, end, depth + 1, len(nodes) - 1))
                begin = end
            elif end - begin >= LEAF:
                children.append((begin, end, None, len(nodes) - 1))
                begin = end
        if begin < high:
            children.append((begin, high, None, len(nodes) - 1))
        ahead += reversed(children)
    return nodes


class BestDocuments:
    """The best documents of every item among those seen so far."""

    def __init__(self, weights: np.ndarray, top: int):
        self.weights = weights
        self.scores = np.zeros((top, weights.shape[1]), np.int64)
        self.ids = np.full((top, weights.shape[1]), NO_ID, np.int64)

    def search(self, ids: np.ndarray, length: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Walk the trie of these documents; ``terms`` are numbered by falling frequency and ascend in a document."""
        vectors = [terms[a:b] for a, b in zip(starts[:-1], starts[1:])]
        order = sorted(range(len(ids)), key=lambda d: vectors[d].astype(">u4").tobytes())
        lows, highs, parents = np.array(subtrees([vectors[d] for d in order])).T
        inner = np.zeros(len(lows), bool)
        inner[parents[1:]] = True

        most = np.zeros((len(lows), len(self.weights)), np.int64)
        least = np.full(len(lows), NO_ID >> 8)
        for node in reversed(range(len(lows))):
            if not inner[node]:
                own = order[lows[node]:highs[node]]
                np.maximum.at(most[node], np.concatenate([vectors[d] for d in own]),
                              np.concatenate([counts[starts[d]:starts[d + 1]] for d in own]))
                least[node] = length[own].min()
            if node:
                np.maximum(most[parents[node]], most[node], out=most[parents[node]])
                least[parents[node]] = min(least[parents[node]], least[node])
        # Sums of whole numbers below 2**53 are exact in doubles.
        bounds = saturation(most, least[:, None]).astype(float) @ self.weights

        closed = np.zeros(len(lows), bool)
        for node in range(len(lows)):
            closed[node] |= node > 0 and closed[parents[node]]
            if closed[node]:
                continue
            open_items = np.flatnonzero((bounds[node] >= self.scores[-1]) & (bounds[node] > 0))
            closed[node] = not len(open_items)
            if len(open_items) and not inner[node]:
                self.rank(np.array(order[lows[node]:highs[node]]), open_items, ids, length, starts, terms, counts)

    def rank(self, docs, items, ids, length, starts, terms, counts) -> None:
        """Score ``docs`` for ``items`` and keep the best, equal scores by ascending id."""
        size = starts[docs + 1] - starts[docs]
        row = np.repeat(np.arange(len(docs)), size)
        entry = np.repeat(starts[docs] - np.cumsum(size) + size, size) + np.arange(len(row))
        used, column = np.unique(terms[entry], return_inverse=True)
        gains = np.zeros((len(docs), len(used)))
        gains[row, column] = saturation(counts[entry], length[docs][row])
        scores = (gains @ self.weights[np.ix_(used, items)]).astype(np.int64)
        better = scores.max(axis=0) >= np.maximum(self.scores[-1, items], 1)
        items = items[better]
        scores = np.concatenate((self.scores[:, items], scores[:, better]))
        names = np.concatenate((self.ids[:, items], np.broadcast_to(ids[docs][:, None], (len(docs), len(items)))))
        best = np.lexsort((names, -scores), axis=0)[:len(self.scores)]
        self.scores[:, items] = np.take_along_axis(scores, best, 0)
        self.ids[:, items] = np.take_along_axis(names, best, 0)


def search_block(docs: DataFrame, ids: list, terms: list[Counter], id_field: StructField, top: int) -> DataFrame:
    spark = docs.sparkSession
    wanted = np.array(sorted(set().union(*terms)), np.uint64)
    schema = StructType([StructField("item", LongType()), id_field, StructField("doc_id", LongType()), StructField("score", LongType())])
    if not len(wanted):
        return spark.createDataFrame([], schema)
    vectors = landed(docs.select("doc_id", restricted_vectors(wanted)("text").alias("v")).select("doc_id", "v.*")
                     .filter("n > 0"), "term-vectors")
    texts, words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(wanted), np.int64)
    for term, often in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = often
    order = np.argsort(-holders, kind="stable")
    rank = np.argsort(order)
    place = {h: rank[i] for i, h in enumerate(wanted.tolist())}
    worth = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * h + 1))) for h in holders[order].tolist()])
    weights = np.zeros((len(wanted), len(ids)))
    for item, own in enumerate(terms):
        for term, often in own.items():
            weights[place[term], item] = often * worth[place[term]]

    id_type = to_arrow_type(id_field.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(weights, top)
        for batch in batches:
            n = batch["n"].to_numpy()
            starts = batch["terms"].offsets.to_numpy().astype(np.int64)
            numbers = rank[batch["terms"].flatten().to_numpy()]
            starts -= starts[0]
            by_rank = np.lexsort((numbers, np.repeat(np.arange(len(n)), np.diff(starts))))
            best.search(batch["doc_id"].fill_null(NO_ID).to_numpy(), 25 + 75 * n * texts // words, starts,
                        numbers[by_rank], batch["counts"].flatten().to_numpy().astype(np.int64)[by_rank])
        _, item = found = np.nonzero(best.scores)
        names = best.ids[found]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array([ids[i] for i in item]).cast(id_type),
                                          pa.array(names, mask=names == NO_ID), pa.array(best.scores[found])],
                                         ["item", "item_id", "doc_id", "score"])

    return vectors.filter(F.size("terms") > 0).mapInArrow(run, schema)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents of every row of ``items``.

    Terms are runs of letters, digits and characters outside ASCII. Rare terms
    weigh more, repeated ones add less each time, and long documents need more
    of them. Documents that share no weighted term with the item are left out, so
    items without terms give no rows. Equal scores are ranked by ``doc_id``, rows without one last.
    Items that share an id are ranked each for itself.
    """
    id_field = items.schema["item_id"]
    found = None
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for ids, terms in item_blocks(items.select("item_id", "text")):
        part = (search_block(docs.select("doc_id", "text"), ids, terms, id_field, top)
                .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
                .select("item_id", "rank", "doc_id", "score"))
        found = part if found is None else found.unionAll(part)
    if found is None:
        schema = StructType([id_field, *docs.select(F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"),
                                                    F.lit(1).cast("long").alias("score")).schema])
        return docs.sparkSession.createDataFrame([], schema)
    return found


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that suit each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
