"""Spark session settings and shared storage locations.

The analytics run on any SparkSession. ``build_session`` is a convenience for
command-line runs and tests: UTC session time, adaptive execution with skew
handling, and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "tracklens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession configured for event analytics.

    AQE coalesces the many small post-aggregation partitions and splits skewed
    join partitions (a crawler cookie or a NULL session can hold a large share
    of all rows). Scans are split into 256 MB input partitions and shuffle
    partitions are sized towards 128 MB after coalescing, so on a large
    cluster ``shuffle_partitions`` should be set high (thousands) and AQE left
    to merge what turns out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own; on a cluster an unset directory is
    an error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get(_CHECKPOINT_KEY, None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="tracklens-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tracklens", f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_path(spark: SparkSession, name: str, root: str) -> str:
    """The folder under the shared checkpoint root where a dataset's ``name`` table lives on from run to run."""
    return f"{checkpoint_root(spark)}/tracklens/{name}-{zlib.crc32(root.rstrip('/').encode()):08x}"
