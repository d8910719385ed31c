"""Replaying a bounded table as a stream, one delivery per trigger.

Every delivery (a value of the delivery column, such as a file number) is
written as the same number of Parquet files, one unless deliveries are large,
and the files get modification times in delivery order. Spark's file source
takes files oldest first, so a stream that takes that many files per trigger
sees exactly one delivery per trigger, in ascending order. Files are first written to a staging folder and then released into the
watched folder, all at once or in steps (to stop a query part-way and restart
it from its checkpoint).
"""

from __future__ import annotations

import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossbar.config import hadoop_path, shuffle_partitions

_RANK = "_delivery_rank"
_PART = "_delivery_part"
# Rows of one staged file; a larger delivery is split over several files.
ROWS_PER_FILE = 50_000


@dataclass
class Staged:
    """Delivery files written to ``staging``, ready to be released into ``watched``."""

    spark: SparkSession
    staging: str
    watched: str
    files: list[str]  # staged files, those of a delivery next to each other
    values: list      # delivery value per rank
    names: list[str] | None = None  # released file names (default: numbered)
    files_per_delivery: int = 1
    released: int = 0

    @property
    def count(self) -> int:
        return len(self.files) // self.files_per_delivery

    def release(self, upto: int | None = None) -> int:
        """Move the deliveries of rank below ``upto`` (default: all) into the
        watched folder; returns how many have been released so far."""
        upto = self.count if upto is None else min(upto, self.count)
        fs, _ = hadoop_path(self.spark, self.watched)
        jvm = self.spark.sparkContext._jvm
        base = int(time.time() * 1000) - 1000 * (self.count + 1)

        def move(i: int) -> None:
            src = jvm.org.apache.hadoop.fs.Path(self.files[i])
            rank, part = divmod(i, self.files_per_delivery)
            name = self.names[i] if self.names else f"delivery-{rank:09d}-{part:04d}.parquet"
            dst = jvm.org.apache.hadoop.fs.Path(f"{self.watched}/{name}")
            if not fs.rename(src, dst):
                raise OSError(f"could not move {self.files[i]}")
            fs.setTimes(dst, base + 1000 * rank + 999 * part // self.files_per_delivery, -1)

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(move, range(self.released * self.files_per_delivery, upto * self.files_per_delivery)))
        self.released = max(self.released, upto)
        return self.released

    def stream(self, schema) -> DataFrame:
        """A stream over the released deliveries, one per trigger."""
        return delivery_stream(self.spark, self.watched, schema, self.files_per_delivery)


def stage_deliveries(
    df: DataFrame, folder: str, delivery: str = "batch", empty: list | None = None, rows_per_file: int = ROWS_PER_FILE, fan_out: int = 1
) -> Staged:
    """Write the deliveries of ``df`` as Parquet files under ``folder/staging``;
    the watched folder is ``folder/watched``.

    Every delivery gets as many files as the largest one needs at ``rows_per_file``,
    without rows where it has fewer, so that tasks share the work on a large delivery.
    A stream that makes ``fan_out`` rows of each one, such as a row for every window, is
    given files for that many rows, as far as there are cores to read them at once.
    ``empty`` lists delivery values that have no rows but must still take their
    own trigger. Deliveries are ranked by value, ascending; NULL deliveries are
    not allowed."""
    spark = df.sparkSession
    staging, watched = f"{folder}/staging", f"{folder}/watched"
    largest = df.groupBy(delivery).count().agg(F.max("count")).first()[0] or 0
    at_once = min(spark.sparkContext.defaultParallelism, math.ceil(largest * fan_out / rows_per_file))
    parts = min(1000, max(1, at_once, math.ceil(largest / rows_per_file)))
    (
        df.withColumns({_RANK: F.col(delivery), _PART: F.pmod(F.xxhash64(*df.columns), F.lit(parts))})
        .repartition(shuffle_partitions(spark), _RANK, _PART)
        .write.mode("overwrite")
        .partitionBy(_RANK, _PART)
        .parquet(staging)
    )
    fs, pattern = hadoop_path(spark, f"{staging}/*/*/part-*.parquet")
    cast = int if dict(df.dtypes)[delivery] in ("bigint", "int", "smallint", "tinyint") else str
    found: dict = {}
    for status in fs.globStatus(pattern):
        path = status.getPath().toString()
        value, part = (piece.split("=", 1)[1] for piece in path.split("/")[-3:-1])
        if found.setdefault((cast(value), int(part)), path) != path:
            raise RuntimeError("part of a delivery was written as more than one file")
    values = sorted({v for v, _ in found} | set(empty or []))
    missing = [(v, p) for v in values for p in range(parts) if (v, p) not in found]
    if missing:
        blank = f"{folder}/blank"
        spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(blank)
        template = next(
            p.getPath() for p in fs.listStatus(hadoop_path(spark, blank)[1]) if p.getPath().getName().endswith(".parquet")
        )
        jvm = spark.sparkContext._jvm
        for i, place in enumerate(missing):
            dst = f"{staging}/empty-{i}.parquet"
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, template, fs, jvm.org.apache.hadoop.fs.Path(dst), False, spark.sparkContext._jsc.hadoopConfiguration())
            found[place] = dst
    fs.mkdirs(hadoop_path(spark, watched)[1])
    files = [found[v, p] for v in values for p in range(parts)]
    return Staged(spark, staging, watched, files, values, files_per_delivery=parts)


def delivery_rank() -> Column:
    """The rank of the delivery a streamed row came from, read from its file name."""
    return F.regexp_extract(F.input_file_name(), r"delivery-([0-9]+)-[0-9]+\.parquet$", 1).cast("long")


def delivery_stream(spark: SparkSession, watched: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A stream over the watched folder taking ``files_per_trigger`` files per
    trigger, oldest first, with the declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(watched)
    )
