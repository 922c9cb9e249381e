"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a 63-bit key: the checksum of the text, then a hash
of ``doc_id``. Exact byte counts below candidate boundaries narrow every
splitter down, eleven bits at a time, until it is near enough to its share of
the bytes. Only then do the rows move, once. Equal texts are neighbours in
this order and share a shard unless a splitter has to cut through their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import landed

#: Bits of the key that a histogram leaves out; from the third on, a bin holds one text.
SHIFTS = (52, 41, 31, 20, 10, 0)
KEY_BITS = 63
TEXT_SHIFT = 31


def text_size(text: Column) -> Column:
    """UTF-8 bytes and one for the line end; a null text is empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")))


def order_key() -> Column:
    return (F.shiftleft(F.col("text_crc32"), TEXT_SHIFT)
            .bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << TEXT_SHIFT) - 1))))


def find_splitters(keys: DataFrame, total: int, shards: int, tolerance: float) -> list[int]:
    """Least key of every shard but the first, from exact counts over ``keys`` (key, size).

    Each round brings one histogram of at most ``shards`` times 2048 bins to
    the driver, over the bins that still hold an open splitter.
    """
    slack = tolerance * total / shards
    found, above = {}, KEY_BITS
    #: Target in bytes, by splitter; and per splitter its bin and the bytes below that bin.
    targets = {j: total * j / shards for j in range(1, shards)}
    place = {j: (0, 0) for j in targets}
    for shift in SHIFTS:
        open_bins = sorted({b for b, _ in place.values()})
        if not open_bins:
            break
        inside = F.shiftright("key", above).isin(open_bins) if above < KEY_BITS else F.lit(True)
        counts: dict[int, list[tuple[int, int]]] = {}
        for row in (keys.filter(inside).groupBy(F.shiftright("key", shift).alias("bin"))
                    .agg(F.sum("size").alias("bytes")).orderBy("bin").collect()):
            counts.setdefault(row.bin >> (above - shift), []).append((row.bin, row.bytes))
        narrowed = {}
        for j, (parent, below) in place.items():
            for b, size in counts[parent]:
                if below + size > targets[j]:
                    break
                below += size
            before, after = targets[j] - below, below + size - targets[j]
            if min(before, after) <= slack or shift == 0:
                found[j] = (b if before <= after else b + 1) << shift
            else:
                narrowed[j] = (b, below)
        place, above = narrowed, shift
    return [found[j] for j in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.005,
                    task_bytes: int = 128 << 20) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``, replaced if they exist.

    Shards differ from an equal share of the bytes by ``tolerance`` or by half
    a document. Slots count from 0 without gaps in each shard; rows with equal
    ``doc_id`` get slots of their own. No rows give no rows.
    """
    sized = docs.withColumns({"size": text_size(F.col("text")), "text_crc32": text_crc32(F.col("text"))})
    keys = landed(sized.select(order_key().alias("key"), "size", F.xxhash64("doc_id", F.lit(1)).alias("spread")),
                  "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters = find_splitters(keys, total, shards, tolerance) if total else []
    parts = max(1, -(-total // (shards * task_bytes)))

    def shard(key: Column) -> Column:
        return sum((F.when(key >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")

    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts))
    earlier = Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    #: One row for every ``task_bytes`` of text or less than ``shards`` more, so small enough to send everywhere.
    offsets = (keys.groupBy(shard(F.col("key")).alias("__shard"), F.pmod("spread", F.lit(parts)).alias("__part"))
               .count().select("__shard", "__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before")))
    placed = sized.withColumns({"shard": shard(order_key()), "__part": part})
    nth = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("doc_id"))
    return (placed.withColumn("slot", nth.cast("long") - 1)
            .join(F.broadcast(offsets.withColumnRenamed("__part", "__of")),
                  (F.col("shard") == F.col("__shard")) & (F.col("__part") == F.col("__of")))
            .withColumn("slot", F.col("slot") + F.col("__before"))
            .drop("__shard", "__part", "__of", "__before"))


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with nearly equal bytes in every shard."""
    placed = shard_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
