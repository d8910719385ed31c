"""Running a streaming query over what is available, then stopping.

Queries use ``trigger(availableNow=True)``: they process every file present at
start, honouring the per-trigger file limit, and stop by themselves. Progress
and state live in the checkpoint folder, so running the same query again with
the same checkpoint continues where it stopped, exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crossbar.config import checkpoint_root

# Rows per state partition a micro-batch should hold at most.
ROWS_PER_STATE_PARTITION = 50_000


def state_partitions(spark: SparkSession, rows_per_trigger: float) -> int:
    """Partitions for a stateful query: enough that no partition of a trigger
    exceeds ``ROWS_PER_STATE_PARTITION`` rows, never more than the session's
    shuffle partitions. Fixed in the checkpoint when the query first starts."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(cap, math.ceil(rows_per_trigger / ROWS_PER_STATE_PARTITION)))


_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_CHECKSUM_KEY = "spark.sql.streaming.checkpoint.fileChecksum.enabled"
# Checkpoint file manager built on the FileSystem API, by package across Spark versions.
_FILESYSTEM_MANAGERS = [
    "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "org.apache.spark.sql.execution.streaming.FileSystemBasedCheckpointFileManager",
]


def _query_settings(spark: SparkSession, partitions: int | None) -> dict[str, str]:
    """Session settings to apply while a query starts.

    On a local checkpoint folder, progress logs go through the FileSystem API:
    without native Hadoop libraries the default FileContext path sets file
    permissions by spawning a process for every log file. Shared file systems
    keep Spark's default. Local files have a checksum of their own, so Spark's
    second checksum file is left out there. What the user configured is left alone."""
    settings = {}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    local = checkpoint_root(spark).startswith("file:")
    if local and spark.conf.get(_CHECKSUM_KEY, None) is None:
        settings[_CHECKSUM_KEY] = "false"
    if local and spark.conf.get(_MANAGER_KEY, None) is None:
        jvm = spark.sparkContext._jvm
        for name in _FILESYSTEM_MANAGERS:
            try:
                jvm.java.lang.Class.forName(name)
            except Exception:
                continue
            settings[_MANAGER_KEY] = name
            break
    return settings


def _start(spark: SparkSession, start, partitions: int | None):
    settings = _query_settings(spark, partitions)
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_available(
    spark: SparkSession,
    writer: DataStreamWriter,
    *,
    partitions: int | None = None,
    on_end: Callable[[], None] | None = None,
) -> None:
    """Start ``writer`` with an available-now trigger and wait for it to stop.
    Then, if no trigger failed, run ``on_end``.

    ``partitions`` sets the shuffle (and state) partitions for the query's
    first start; the session's settings are restored afterwards."""
    query = _start(spark, lambda: writer.trigger(availableNow=True).start(), partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    if on_end is not None:
        on_end()


def start_every(spark: SparkSession, writer: DataStreamWriter, interval: str, *, partitions: int | None = None):
    """Start ``writer`` as a long-running query triggered every ``interval``
    (for example ``"10 seconds"``) and return the running query."""
    return _start(spark, lambda: writer.trigger(processingTime=interval).start(), partitions)
