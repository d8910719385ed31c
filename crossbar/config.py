"""Session settings and shared storage locations used by the jobs.

Jobs that cut lineage or write intermediate tables put them under the
checkpoint folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes a job's only copy of an
intermediate result with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: bar times are epoch based and so are windows."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    A session on one machine that names none gets a fresh temporary folder. On a
    cluster a missing setting is an error, since executors would not share such a
    folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        configured = tempfile.mkdtemp(prefix="checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop ``(FileSystem, Path)`` pair for a path, for listing and file times."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p
