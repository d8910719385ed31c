"""Streams over a few small deliveries: stream equals batch, restarts keep
exactly-once output, late rows follow the watermark."""

from __future__ import annotations

import random

import pytest
from crossbar.streaming import replay, runner

TICKS = "bar_id long, name string, tick long, close double, batch long"
DAY = 86_400


def ticks(seed=1, batches=5, per_batch=12):
    rng = random.Random(seed)
    rows, bar = [], 0
    for b in range(batches):
        for _ in range(per_batch):
            rows.append((bar, rng.choice(["A", "B", None]), b * 100 + rng.randrange(0, 100), round(rng.uniform(1, 9), 2), b))
            bar += 1
    return rows


def run_appending(spark, df, folder, build, restart_at=None):
    staged = replay.stage_deliveries(df, folder)
    stream = replay.delivery_stream(spark, staged.watched, df.schema)
    steps = [restart_at, staged.count] if restart_at else [staged.count]
    for upto in steps:
        staged.release(upto)
        writer = (
            build(stream).writeStream.outputMode("append").format("parquet")
            .option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint")
        )
        runner.run_available(spark, writer, partitions=2)
    return spark.read.parquet(f"{folder}/out")


def daily(rows):
    return [(i, n, d, c, b) for i, (n, d, c, b) in enumerate(rows)]


DAILY = "row_id long, name string, date long, close double, batch long"


def test_large_triggers_are_shared_by_tasks(spark):
    assert [runner.state_partitions(spark, n) for n in (10, 50_001, 400_000)] == [1, 2, 8]


def test_large_deliveries_are_split_over_files(spark, tmp_path):
    df = spark.range(120_000).selectExpr("id", "0L AS batch")
    assert replay.stage_deliveries(df, str(tmp_path)).files_per_delivery == 3
