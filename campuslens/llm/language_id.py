"""Language identification with a small convolutional network over bytes.

The network slides filters of several widths over fixed-length windows of
UTF-8 bytes, keeps each filter's strongest response in the window and feeds
these to a softmax. It is trained in numpy on a bounded sample of labelled
texts; a document's prediction is the mean over all of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_text import text_slices

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 128
STEP = WINDOW - max(WIDTHS) + 1
UNKNOWN = "und"


@dataclass
class ByteConvNet:
    """Filter tables (one per width and tap), biases and the softmax layer."""

    languages: list[str]
    taps: list[list[np.ndarray]]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        taps = [[rng.normal(0, 0.3, (256, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS]
        total = FILTERS * len(WIDTHS)
        return cls(languages, taps, np.zeros(total, np.float32),
                   rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of every filter in every window and, on request, its position."""
        best, at = [], []
        for width, tables in zip(WIDTHS, self.taps):
            span = windows.shape[1] - width + 1
            response = tables[0][windows[:, :span]]
            for k in range(1, width):
                response += tables[k][windows[:, k:k + span]]
            if where:
                at.append(response.argmax(axis=1))
            best.append(response.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), np.concatenate(at, axis=1) if where else None

    def pair_tables(self) -> list[np.ndarray]:
        """The taps summed over every pair of bytes, so that a position takes five look-ups instead of nine."""
        two, three, four = self.taps
        return [(a[:, None] + b).reshape(-1, FILTERS) for a, b in (two, three[:2], four[:2], four[2:])]

    def pooled_fast(self, windows: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """:meth:`pooled` by way of :meth:`pair_tables`; positions come first, for long inner loops."""
        at = np.ascontiguousarray(windows.T)
        pairs = at[:-1].astype(np.intp) << 8 | at[1:]
        three = tables[1].take(pairs[:-1], axis=0)
        three += self.taps[1][2].take(at[2:], axis=0)
        four = tables[2].take(pairs[:-2], axis=0)
        four += tables[3].take(pairs[2:], axis=0)
        best = (tables[0].take(pairs, axis=0).max(axis=0), three.max(axis=0), four.max(axis=0))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.dense_bias
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int = 10,
            rate: float = 0.01, batch: int = 64) -> None:
        """Adam on the cross-entropy; only the pooled positions pass a gradient to the filters."""
        weights = [t for tables in self.taps for t in tables] + [self.bias, self.dense, self.dense_bias]
        mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        columns = np.arange(FILTERS)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for rows in np.split(order, range(batch, len(order), batch)):
                x = windows[rows]
                pooled, at = self.pooled(x, where=True)
                error = self.probabilities(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.dense.T) * (pooled > 0)
                slopes = []
                for i, width in enumerate(WIDTHS):
                    part = slice(i * FILTERS, (i + 1) * FILTERS)
                    for k in range(width):
                        slope = np.zeros((256, FILTERS), np.float32)
                        np.add.at(slope, (np.take_along_axis(x, at[:, part] + k, axis=1), columns), back[:, part])
                        slopes.append(slope)
                slopes += [back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, slopes, mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the language, its mean probability) of every whole text."""
        chosen, score, tables = np.zeros(len(texts), np.int64), np.zeros(len(texts)), self.pair_tables()
        for first, data, offsets in text_slices(texts):
            sums = np.zeros((len(offsets) - 1, len(self.languages)))
            starts, owner, sizes = window_starts(offsets)
            for part in np.split(np.arange(len(starts)), range(256, len(starts), 256)):
                found = self.probabilities(self.pooled_fast(cut(data, starts[part], sizes[part]), tables))
                np.add.at(sums, owner[part], found * sizes[part, None])
            rows = slice(first, first + len(sums))
            total = np.maximum(sums.sum(axis=1), 1e-9)
            chosen[rows], score[rows] = sums.argmax(axis=1), sums.max(axis=1) / total
        return chosen, np.clip(score, 0, 1)


def window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, document, bytes) of overlapping windows that cover every filter position of every text."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-(lengths - (WINDOW - STEP)) // STEP)) * (lengths > 0)
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + nth * STEP
    return starts, owner, np.minimum(WINDOW, offsets[owner + 1] - starts)


def cut(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The windows as rows of bytes, filled up with zeros."""
    place = np.arange(WINDOW)
    taken = data[np.minimum(starts[:, None] + place, len(data) - 1)]
    return np.where(place < sizes[:, None], taken, 0)


def training_texts(labelled: DataFrame, per_language: int, chars: int = 400) -> DataFrame:
    """A passage of at most ``per_language`` texts of each language, chosen by a hash of ``doc_id``."""
    order = F.xxhash64("doc_id")
    begin = F.pmod(order, F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("order", "passage"))
    return (labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
            .select("lang", order.alias("order"), F.substring(F.col("text"), begin, F.lit(chars)).alias("passage"))
            .withColumn("nth", nth).filter(F.col("nth") <= per_language).drop("nth"))


def train_language_model(labelled: DataFrame, per_language: int = 600, seed: int = 7) -> ByteConvNet:
    """Fit the network on columns ``doc_id``, ``text`` and ``lang``.

    ``per_language`` bounds the sample that reaches the driver. Every passage
    gives whole windows and one short piece, so that short texts are known too.
    """
    rows = sorted(training_texts(labelled, per_language).collect())
    rng = np.random.default_rng(seed)
    names = sorted({r.lang for r in rows})
    net = ByteConvNet.start(names, rng)
    windows, labels = [], []
    for row in rows:
        data = np.frombuffer(row.passage.encode(), np.uint8)
        begin = int(rng.integers(0, max(1, len(data) - 20)))
        for piece in (data[:WINDOW], data[-WINDOW:], data[begin:begin + int(rng.integers(8, 60))]):
            windows.append(np.pad(piece, (0, WINDOW - len(piece))))
            labels.append(names.index(row.lang))
    if windows:
        net.fit(np.array(windows), np.array(labels), rng)
    return net


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, both replaced if they exist.

    A null text, one without a letter, and any text under a network without
    languages is ``und`` with score 0.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        chosen, score = net.predict(texts)
        return pa.StructArray.from_arrays([pa.array(np.array(net.languages, object)[chosen], pa.string()),
                                           pa.array(score)], ["lang", "score"])

    if not net.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    known, found = has_letter(F.col("text")), F.col("__language")
    return (docs.withColumn("__language", predict("text"))
            .withColumns({"lang_pred": F.when(known, found["lang"]).otherwise(UNKNOWN),
                          "score": F.when(known, found["score"]).otherwise(0.0)}).drop("__language"))


def held_out() -> Column:
    """The quarter of the documents that no training reads."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    net = train_language_model(docs.filter(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
