"""Streams: final results equal the batch answer, including after a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq

from campuslens.sources.schemas import APPLICATIONS, ERROR_ROWS, TERM_ENROLLMENTS
from campuslens.streaming import counts, current_enrollment
from tests.oracle import assert_same


def split_into_deliveries(src: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files (every k-th row), newest rows first, as separate deliveries."""
    table = pq.read_table(src)
    n = table.num_rows
    names = []
    for i in range(parts):
        path = os.path.join(folder, f"delivery-{i:03d}.parquet")
        pq.write_table(table.take(list(range(n - 1 - i, -1, -parts))), path)
        names.append(path)
    return names


def stage(folder: str, files: list[str], staging: str) -> None:
    for f in files:
        os.replace(f, os.path.join(folder, os.path.basename(f)))


def test_current_enrollment_stream_restarts(spark, data_dirs):
    d = data_dirs["sf0.01"]
    work = tempfile.mkdtemp(prefix="stream-")
    staging, inbox = os.path.join(work, "staging"), os.path.join(work, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = split_into_deliveries(os.path.join(d, "term_enrollments.parquet"), staging, 4)
    stage(inbox, files[:2], staging)
    current_enrollment.stream_current_enrollment(spark, inbox, f"{work}/t", f"{work}/ck")
    stage(inbox, files[2:], staging)
    out = current_enrollment.stream_current_enrollment(spark, inbox, f"{work}/t", f"{work}/ck")
    assert_same(out, d, counts.STREAM_CURRENT_ENROLLMENT_SQL)


def test_applicant_counts_stream_restarts(spark, data_dirs):
    d = data_dirs["odd"]
    work = tempfile.mkdtemp(prefix="stream-")
    staging, inbox = os.path.join(work, "staging"), os.path.join(work, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = split_into_deliveries(os.path.join(d, "applications.parquet"), staging, 3)
    stage(inbox, files[:1], staging)
    counts.stream_applicant_counts(spark, inbox, f"{work}/r", f"{work}/ck")
    stage(inbox, files[1:], staging)
    out = counts.stream_applicant_counts(spark, inbox, f"{work}/r", f"{work}/ck")
    assert_same(out, d, counts.STREAM_APPLICANT_COUNTS_SQL)


def test_error_counts_stream_replay_is_idempotent(spark, data_dirs):
    d = data_dirs["odd"]
    work = tempfile.mkdtemp(prefix="stream-")
    out = counts.stream_error_counts(spark, d, f"{work}/p", f"{work}/ck", glob="error_rows.parquet")
    assert_same(out, d, counts.STREAM_ERROR_COUNTS_SQL)
    # replaying batch 0 (as after a failure before the checkpoint commit) must not double count
    batch = spark.read.schema(ERROR_ROWS).parquet(os.path.join(d, "error_rows.parquet"))
    counts.write_error_batch(batch, f"{work}/p", 0)
    assert_same(counts.read_error_counts(spark, f"{work}/p"), d, counts.STREAM_ERROR_COUNTS_SQL)
    # an attempt that was written but never committed is ignored
    counts.error_batch_parts(batch)["rows"].write.parquet(f"{work}/p/rows/batch=0/attempt=abandoned")
    assert_same(counts.read_error_counts(spark, f"{work}/p"), d, counts.STREAM_ERROR_COUNTS_SQL)


def test_schemas_match_tables(data_dirs):
    d = data_dirs["sf0.01"]
    for name, schema in (("term_enrollments", TERM_ENROLLMENTS), ("applications", APPLICATIONS),
                         ("error_rows", ERROR_ROWS)):
        assert pq.read_schema(os.path.join(d, f"{name}.parquet")).names == schema.fieldNames()
