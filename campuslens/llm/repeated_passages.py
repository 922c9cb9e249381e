"""Passages that an earlier document has too, by hashes of runs of bytes around anchors.

Of each 50-byte window the 16-byte string with the least hash is its anchor,
which equal windows have in common. Neighbouring windows with one anchor are a
run, and documents first meet by anchor with a hash of each run's bytes: copies
of whole runs are settled there. Only where runs with one anchor differ are the
bytes of their first holders laid side by side, window by window. Places are
not sent along, as they follow from the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_text import mix, range_hasher, repeated, running, text_slices
from .storage import landed

LENGTH = 50
ANCHOR = 16
#: Windows that can hold one place of an anchor; longer runs, as in "-----", are cut.
MOST = LENGTH - ANCHOR + 1


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, windows, content, anchor) of every run; ``content`` is a hash of all bytes that its windows cover."""
    if len(data) < LENGTH:
        return *(np.zeros(0, np.int64),) * 3, *(np.zeros(0, np.uint64),) * 2
    hashes = range_hasher(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchor = least_in_window(hashes(at, at + ANCHOR), MOST)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= offsets[owner + 1]
    first = np.ones(len(anchor), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(first)
    first |= (np.arange(len(anchor)) - np.repeat(begins, np.diff(np.append(begins, len(anchor))))) % MOST == 0
    starts = np.flatnonzero(first & whole)
    before = running(whole)
    windows = before[np.append(starts[1:], len(anchor))] - before[starts]
    # 40 bits tell anchors apart well enough, as contents are compared too, and take less room between machines.
    return owner[starts], starts, windows, hashes(starts, starts + windows + LENGTH - 1), anchor[starts] >> np.uint64(24)


def joined(lists: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *lists])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each start."""
    return np.repeat(starts - running(counts)[:-1], counts) + np.arange(counts.sum())


def run_hashes(texts: pa.Array) -> pa.Array:
    """(content, anchor) of the different runs of each text."""
    counts, contents, anchors = [], [], []
    for _, data, offsets in text_slices(texts):
        owner, _, _, content, anchor = anchored_runs(data, offsets)
        new = ~repeated(content ^ mix(owner.astype(np.uint64)))[1]
        counts.append(np.bincount(owner[new], minlength=len(offsets) - 1))
        contents.append(content[new])
        anchors.append(anchor[new])
    rows = pa.StructArray.from_arrays([pa.array(joined(x, np.uint64).view(np.int64)) for x in (contents, anchors)], ["content", "anchor"])
    return pa.ListArray.from_arrays(running(joined(counts, np.int64)).astype(np.int32), rows)


def listed_runs(texts: pa.Array, lists: pa.Array):
    """(bytes, offsets, runs, place in the flat list of each run) slice by slice, of the runs whose content is listed for their text."""
    ends = running(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    wanted = (flat.field("content") if pa.types.is_struct(flat.type) else flat).to_numpy(zero_copy_only=False).view(np.uint64)
    for first, data, offsets in text_slices(texts):
        here = ends[first:first + len(offsets)]
        keys = wanted[here[0]:here[-1]] ^ mix(np.repeat(np.arange(len(here) - 1), np.diff(here)).astype(np.uint64))
        if not len(keys):
            yield data, offsets, (np.zeros(0, np.int64),) * 5, np.zeros(0, np.int64)
            continue
        runs = anchored_runs(data, offsets)
        own = runs[3] ^ mix(runs[0].astype(np.uint64))
        order = np.argsort(keys)
        at = order[np.minimum(np.searchsorted(keys[order], own), len(keys) - 1)]
        found = keys[at] == own
        yield data, offsets, tuple(x[found] for x in runs), here[0] + at[found]


def run_bytes(texts: pa.Array, contents: pa.Array) -> pa.Array:
    """(content, anchor, body) of the listed runs of each text."""
    counts, hashes, anchors, sizes, bodies = [], [], [], [], []
    for data, offsets, (owner, starts, windows, content, anchor), place in listed_runs(texts, contents):
        new = ~repeated(place)[1]
        size = windows[new] + LENGTH - 1
        counts.append(np.bincount(owner[new], minlength=len(offsets) - 1))
        hashes.append(content[new].astype(np.uint64))
        anchors.append(anchor[new].astype(np.uint64))
        sizes.append(size)
        bodies.append(data[spread(starts[new], size)])
    body = binary(running(joined(sizes, np.int64)), joined(bodies, np.uint8))
    rows = pa.StructArray.from_arrays([*(pa.array(joined(x, np.uint64).view(np.int64)) for x in (hashes, anchors)), body],
                                      ["content", "anchor", "body"])
    return pa.ListArray.from_arrays(running(joined(counts, np.int64)).astype(np.int32), rows)


def binary(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """What is left of each text without the bytes that the marked windows of its listed runs cover."""
    marks = runs.flatten().field("marks").to_numpy(zero_copy_only=False)
    columns = [[], [], [], []]
    bodies = []
    for data, offsets, (_, starts, windows, _, _), place in listed_runs(texts, runs):
        at = spread(starts, windows)
        at = at[(np.repeat(marks[place], windows) >> (at - np.repeat(starts, windows))) & 1 == 1]
        edges = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + LENGTH, minlength=len(data) + 1)
        gone = np.cumsum(edges)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        opens[cuts] = gone[cuts]
        for column, values in zip(columns, (np.ones(len(data), bool), gone, opens, ~gone)):
            column.append(np.diff(running(values)[offsets]))
        bodies.append(data[~gone])
    n_bytes, n_removed, n_spans, n_kept = (joined(x, np.int64) for x in columns)
    return pa.StructArray.from_arrays([*map(pa.array, (n_bytes, n_removed, n_spans)), binary(running(n_kept), joined(bodies, np.uint8))],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])


def shared_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, content, copied): runs that a smaller ``doc_id`` has too, and first holders of runs that differ around one anchor."""
    found = F.explode(F.arrow_udf(run_hashes, "array<struct<content: bigint, anchor: bigint>>")("text"))
    runs = docs.select("doc_id", found.alias("r")).select("doc_id", "r.*").repartition("anchor")
    around = Window.partitionBy("anchor")
    return (runs.withColumn("first", F.min("doc_id").over(Window.partitionBy("anchor", "content")))
            .withColumn("low", F.min("first").over(around)).withColumn("high", F.max("first").over(around))
            .withColumn("copied", F.col("doc_id") > F.col("first")).filter("copied or low < high")
            .select("doc_id", "content", "copied"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): content and marks of runs, with a bit for every window that starts in a document with a smaller ``doc_id`` too."""
    shared = landed(shared_runs(docs), "shared-runs")
    differing = shared.filter("not copied").groupBy("doc_id").agg(F.collect_set("content").alias("contents"))
    bodies = F.explode(F.arrow_udf(run_bytes, "array<struct<content: bigint, anchor: bigint, body: binary>>")("text", "contents"))
    # Equal windows have the same anchor, so they meet without being sent one by one.
    windows = (docs.join(differing, "doc_id").select("doc_id", bodies.alias("r")).select("doc_id", "r.*").repartition("anchor")
               .select("doc_id", "content", "anchor", "body", F.explode(F.sequence(F.lit(0), F.length("body") - LENGTH)).alias("at"))
               .select("doc_id", "content", "anchor", "at", F.xxhash64(F.substring("body", F.col("at") + 1, F.lit(LENGTH))).alias("window")))
    partly = (windows.withColumn("first", F.min("doc_id").over(Window.partitionBy("anchor", "window"))).filter("doc_id > first")
              .groupBy("anchor", "doc_id", "content").agg(F.expr("bit_or(shiftleft(1L, at))").alias("marks")))
    return (shared.filter("copied").select("doc_id", "content", F.lit(-1).cast("bigint").alias("marks"))
            .union(partly.select("doc_id", "content", "marks"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("content", "marks")).alias("runs")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row of ``docs``, with ``kept`` as UTF-8 bytes.

    The smallest ``doc_id`` keeps a passage. Texts are judged as they came in; a
    null text is empty, and rows that share a ``doc_id`` do not shorten each other.
    A row without ``doc_id`` stays whole and shortens no other.
    """
    docs = docs.select("doc_id", "text")
    # The same rows meet their runs twice, so that their texts are dealt out only once.
    known = docs.filter("doc_id is not null")
    runs = repeated_windows(known)
    whole = docs.filter("doc_id is null").withColumn("runs", F.lit(None).cast(runs.schema["runs"].dataType))
    left = F.arrow_udf(without_runs, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    return (known.join(runs, "doc_id", "left").union(whole)
            .select("doc_id", left("text", "runs").alias("d")).select("doc_id", "d.*"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are gone."""
    return (remove_repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
