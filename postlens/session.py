"""Session construction and shared-storage locations.

Jobs never create a session themselves; this module is for command-line use
and tests. Scratch output (round-trip folders, stream checkpoints, store
versions written by the query jobs) goes under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "postlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or get) a session with the settings the jobs assume.

    Times are UTC, adaptive execution is on (runtime coalescing and skew-join
    splitting), and Arrow is used for the few vectorised Python steps. On a
    cluster, set ``shuffle_partitions`` generously (for example input bytes /
    128 MB): adaptive execution coalesces small shuffle partitions to the
    advisory size at run time, while a large job keeps partitions small enough
    to sort and aggregate without spilling.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is created and registered, so that single-machine runs work; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to executors or survive their loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="postlens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/postlens/{label}-{uuid.uuid4().hex}"


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in its store."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
