"""Toxicity scores from class-conditional Kneser-Ney language models.

The context of every word is the class of its text, toxic or ordinary. Each
class has its own discounted word counts; what the discount frees goes to
backoff counts that the classes share: the number of classes a word occurs in,
Kneser-Ney's count of distinct contexts. An expression too rare to judge thus
has nearly the same likelihood in either class. A text is scored by the
difference of its log-likelihoods per word, over the whole text and in its
most toxic passage, so that an insult inside a long text counts. Logistic
regression turns the two into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_text import LOWER, mix, range_hashes, running, text_slices
from .language_id import held_out
from .storage import landed

#: Taken off every count and given to the backoff; above 1, since chance alone puts a rare word into one class.
DISCOUNT = 2.5
#: Words in a passage.
PASSAGE = 4
THRESHOLD = 0.3
#: Words whose counts every executor holds, about 24 MB.
MOST_COMMON = 1_000_000
RARE_TYPE = "array<struct<word: bigint, ordinary: bigint, toxic: bigint>>"

#: Bytes inside words: letters, digits and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def words_of(texts: pa.Array):
    """(first row, word hashes, document of each word, number of texts) slice by slice, in lower case."""
    for first, data, offsets in text_slices(texts):
        inside = WORD[data]
        cuts = offsets[1:-1][offsets[1:-1] < len(data)]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[cuts] |= inside[cuts]
        closes[cuts[cuts > 0] - 1] |= inside[cuts[cuts > 0] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield (first, range_hashes(LOWER[data], starts, ends),
               np.searchsorted(offsets, starts, "right") - 1, len(offsets) - 1)


def distinct_words(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places of the first occurrence of every word in its text."""
    return np.sort(np.unique(words ^ mix(docs.astype(np.uint64)), return_index=True)[1])


@dataclass
class WordTable:
    """Sorted word hashes and the number of ordinary and of toxic texts that hold each."""

    words: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.StructArray) -> WordTable:
        """From the columns ``word``, ``ordinary`` and ``toxic``; a word may come several times."""
        column = rows.column if isinstance(rows, pa.Table) else rows.field
        word, *texts = (column(name).to_numpy(zero_copy_only=False) for name in ("word", "ordinary", "toxic"))
        words, at = np.unique(word.astype(np.int64).view(np.uint64), return_index=True)
        return cls(words, np.column_stack(texts)[at].astype(np.int64))

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """The counts of every word; 0 for those that the table lacks."""
        if not len(self.words):
            return np.zeros((len(words), 2), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.texts[at] * (self.words[at] == words)[:, None]


@dataclass
class Likelihoods:
    """Common words with their counts, and the sums over all words that discounting needs.

    Sums are per class, ordinary first: of the counts, and of what the discount
    takes off them. ``contexts`` is the sum of the backoff counts.
    """

    common: WordTable
    total: np.ndarray
    freed: np.ndarray
    contexts: int

    def uncommon(self, texts: pa.Array) -> pa.Array:
        """The distinct words of each text that are not among the common ones."""
        sizes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for _, words, docs, count in words_of(texts):
            once = distinct_words(words, docs)
            once = once[~self.common.look_up(words[once]).any(axis=1)]
            sizes.append(np.bincount(docs[once], minlength=count))
            found.append(words[once])
        return pa.ListArray.from_arrays(running(np.concatenate(sizes)).astype(np.int32),
                                        pa.array(np.concatenate(found).view(np.int64)))

    def evidence(self, texts: pa.Array, rare: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Log-likelihood difference per word: of each whole text, and of its most toxic passage.

        ``rare`` has the counts of less common words. With ``labels``, each
        text is taken out of the counts of its class before it is judged.
        """
        out, others = np.zeros((len(texts), 2)), WordTable.of(rare.flatten())
        for row, words, docs, count in words_of(texts):
            seen = self.common.look_up(words) + others.look_up(words)
            total, freed = np.tile(self.total, (count, 1)), np.tile(self.freed, (count, 1))
            if labels is not None:
                label, once = labels[row:row + count], distinct_words(words, docs)
                own = (np.arange(len(words)), label[docs])
                # A word without counts is in one or two texts of the class, all of which the discount takes.
                less = np.where(seen[own] > 0, np.clip(DISCOUNT + 1 - seen[own], 0, 1), 1)
                total[np.arange(count), label] -= np.bincount(docs[once], minlength=count)
                freed[np.arange(count), label] -= np.bincount(docs[once], less[once], minlength=count)
                seen[own] = np.maximum(seen[own] - 1, 0)
            shared = ((seen > 0).sum(axis=1) + 1) / self.contexts
            likelihood = np.log((np.maximum(seen - DISCOUNT, 0) + np.maximum(freed, 1)[docs] * shared[:, None])
                                / np.maximum(total, 1)[docs])
            ratio = likelihood[:, 1] - likelihood[:, 0]
            sizes = np.bincount(docs, minlength=count)
            sums = np.concatenate(([0.0], np.cumsum(ratio)))
            ends = np.cumsum(sizes)
            begins = ends - sizes
            stop = np.minimum(np.arange(len(words)) + PASSAGE, ends[docs])
            passage = (sums[stop] - sums[:-1]) / PASSAGE
            full = sizes > 0
            out[row:row + count, 0] = (sums[ends] - sums[begins]) / np.maximum(sizes, 1)
            out[row:row + count, 1][full] = np.maximum.reduceat(passage, begins[full]) if full.any() else 0
        return out


@dataclass
class ToxicityModel:
    likelihoods: Likelihoods
    #: Counts (word, ordinary, toxic) of the words that are not common; None if there are none.
    rare: DataFrame | None
    weights: np.ndarray


def logistic(features: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Newton steps with a light ridge; intercept first."""
    x = np.column_stack((np.ones(len(features)), features))
    ridge, w = np.diag([1e-6, 1e-3, 1e-3]), np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-6:
            break
    return w


def count_words(labelled: DataFrame) -> DataFrame:
    """(word, ordinary, toxic): in how many texts of each class a word occurs."""
    @F.arrow_udf("array<bigint>")
    def words(texts: pa.Array) -> pa.Array:
        return Likelihoods(WordTable(np.zeros(0, np.uint64), np.zeros((0, 2))), *np.zeros((2, 2)), 0).uncommon(texts)

    return (labelled.select("toxic", F.explode(words("text")).alias("word")).groupBy("word")
            .agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")))


def with_rare_counts(docs: DataFrame, likelihoods: Broadcast, rare: DataFrame | None) -> DataFrame:
    """``docs`` with ``__rare``, the counts of those words of the text that are not common."""
    if rare is None:
        return docs.withColumn("__rare", F.array().cast(RARE_TYPE))

    @F.arrow_udf("array<bigint>")
    def uncommon(texts: pa.Array) -> pa.Array:
        return likelihoods.value.uncommon(texts)

    key = F.xxhash64("text")
    found = (docs.select(key.alias("__key"), F.explode(uncommon("text")).alias("word")).join(rare, "word")
             .groupBy("__key").agg(F.collect_set(F.struct("word", "ordinary", "toxic")).alias("__rare")))
    return docs.withColumn("__key", key).join(found, "__key", "left").drop("__key")


def train_toxicity_model(labelled: DataFrame, per_class: int = 3000, most_common: int = MOST_COMMON) -> ToxicityModel:
    """Fit on columns ``doc_id``, ``text`` and ``toxic``.

    Words are counted over all texts. Only the three weights of the regression
    come from a sample, about ``per_class`` whole texts of either class chosen
    by a hash of ``doc_id``; they are weighted back to the classes' true shares,
    and each text is judged by counts without it. At most ``most_common`` words
    are sent to all executors, the others are joined to the texts that hold them.
    """
    known = landed(labelled.filter("toxic in (0, 1) and text is not null")
                   .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), "toxicity-labels")
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    counts = landed(count_words(known), "toxicity-words")
    classes = ("ordinary", "toxic")
    sums = counts.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("double") for x in (
        *classes, *[F.least(F.col(c), F.lit(DISCOUNT)) for c in classes],
        F.lit(1) + sum(F.when(F.col(c) > 0, 1).otherwise(0) for c in classes))]).first()

    # Below the discount in both classes, the backoff cancels out and a word is judged like an unknown one.
    telling = counts.filter(F.greatest(*classes) > DISCOUNT).withColumn("level", F.floor(F.log2(F.col("ordinary") + F.col("toxic"))))
    levels = sorted(telling.groupBy("level").count().collect(), reverse=True)
    sizes = np.cumsum([r["count"] for r in levels])
    fit = int((sizes <= most_common).sum())
    lowest = levels[fit - 1].level if fit else 99
    common = telling.filter(F.col("level") >= lowest).select("word", *classes).toArrow()
    rare = telling.filter(F.col("level") < lowest).select("word", *classes) if fit < len(levels) else None
    likelihoods = Likelihoods(WordTable.of(common), np.array(sums[:2]), np.array(sums[2:4]), int(sums[4]) + 1)
    if len(shares) < 2:
        return ToxicityModel(likelihoods, rare, np.array([5.0 if 1 in shares else -5.0, 0, 0]))

    shared = known.sparkSession.sparkContext.broadcast(likelihoods)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array, rare: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.evidence(texts, rare, labels.to_numpy(zero_copy_only=False))), pa.list_(pa.float64()))

    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.filter(place < F.when(F.col("toxic") == 1, per_class / shares[1]).otherwise(per_class / shares[0]))
    rows = sorted(with_rare_counts(sample, shared, rare).select("toxic", evidence("text", "__rare", "toxic")).collect())
    labels = np.array([r[0] for r in rows], np.int64)
    weights = logistic(np.array([r[1] for r in rows]), labels)
    taken = np.bincount(labels, minlength=2)
    weights[0] += np.log(shares[1] / taken[1]) - np.log(shares[0] / taken[0])
    return ToxicityModel(likelihoods, rare, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted``, both replaced if they exist.

    A null or empty text has no evidence and gets the model's base rate.
    """
    shared, weights = docs.sparkSession.sparkContext.broadcast(model.likelihoods), model.weights

    @F.arrow_udf("double")
    def probability(texts: pa.Array, rare: pa.Array) -> pa.Array:
        found = shared.value.evidence(texts, rare)
        return pa.array(1 / (1 + np.exp(-np.clip(found @ weights[1:] + weights[0], -30, 30))))

    return (with_rare_counts(docs, shared, model.rare).withColumn("score", probability("text", "__rare")).drop("__rare")
            .withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0)))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    # One way to join at every size: labels that fit into memory today may not tomorrow.
    model = train_toxicity_model(docs.filter(~held_out()).join(labels.hint("merge"), "doc_id"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
