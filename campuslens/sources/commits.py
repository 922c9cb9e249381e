"""Commit markers on a shared file system, for sinks that must be idempotent.

A batch's output goes to a folder unique to one attempt; an empty marker
file named ``<batch>-<attempt>`` under ``_commits`` publishes it.  Readers
take only committed attempts (the first committed one per batch), so a
replayed or half-written attempt is never read and nothing is ever deleted.
All file-system calls go through Hadoop, so any shared file system works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def mark(spark: SparkSession, path: str) -> None:
    hpath, fs = _fs(spark, path)
    fs.create(hpath, False).close()


def new_attempt() -> str:
    return uuid.uuid4().hex


def committed(spark: SparkSession, base: str) -> dict[int, str]:
    """{batch id: attempt} of the first committed attempt of every batch under ``base``."""
    hpath, fs = _fs(spark, f"{base}/_commits")
    if not fs.exists(hpath):
        return {}
    out: dict[int, str] = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        batch, _, attempt = name.partition("-")
        if batch.isdigit() and attempt:
            out.setdefault(int(batch), attempt)
    return out


def commit(spark: SparkSession, base: str, batch_id: int, attempt: str) -> None:
    mark(spark, f"{base}/_commits/{int(batch_id):012d}-{attempt}")
