"""Session construction and shared working folders.

Jobs that cut lineage or land tables write under the folder the cluster names
in ``spark.checkpoint.dir``.  A local session without that setting (tests, a
laptop) gets a fresh temporary folder; a cluster session without it is an
error, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


MB = 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MB) -> dict:
    """Settings sized for a cluster reading ``input_bytes`` with ``total_cores`` task slots.

    Shuffles start with about one partition per ``target_partition_bytes`` of
    input (at least two per core) and adaptive execution coalesces them down
    to the advisory size, so a partition fits comfortably in executor memory;
    scans split files at twice that size.  Skew splitting triggers on
    partitions five times the advisory size.  Automatic broadcasts stay
    capped at 64 MB (Spark measures the side before broadcasting).  Streaming
    state lives in RocksDB, off the JVM heap.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(5 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "campuslens", extra: dict | None = None,
                  input_bytes: int | None = None, total_cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Pass ``input_bytes`` and ``total_cores`` on a cluster to size shuffles and
    scans with :func:`scale_settings`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if input_bytes and total_cores:
        conf.update(scale_settings(input_bytes, total_cores))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set locally when absent."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="campuslens-ckpt-")
        sc.getConf().set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, inside the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/campuslens-work/{job}/{uuid.uuid4().hex}"
    local = path[len("file:"):] if path.startswith("file:") else path
    if local.startswith("/"):
        os.makedirs(local, exist_ok=True)
    return path
