"""Every job that replays a table as a stream, on small made-up tables, compared with its statement."""

from __future__ import annotations

import datetime
import os
import random

import pytest
from crossbar.plans.sql import load
from crossbar.streaming import replay, runner

DAY = 86_400
BARS = "open double, high double, low double, close double, volume long, batch long"


def _close(rng: random.Random):
    return rng.choice([None, float("nan"), float("inf")]) if rng.random() < 0.05 else round(rng.uniform(1, 99), 2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made-up bars in eight deliveries: late rows, repeated rows, missing names and unusable closes."""
    rng, root = random.Random(5), str(tmp_path_factory.mktemp("tables"))
    daily, ticks = [], []
    for batch in (2, 3, 5, 6, 7, 8, 9, 11):
        for _ in range(25):
            late = rng.choice([0, 0, 0, 30, 70])
            stamp = (16_000 + batch * 12 + rng.randrange(12) - late) * DAY + rng.choice([0, 0, 43_200, 75_600])
            daily.append((len(daily), rng.choice(["A", "B", None]), stamp, 1.0, 2.0, None, _close(rng), 5, batch))
            tick = max(0, batch * 40 + rng.randrange(40) - rng.choice([0, 0, 0, 60, 120]))
            ticks.append((len(ticks), rng.choice(["A", "A", "A", None]), tick, 1.0, 2.0, None, _close(rng), 5, batch))
    spark.createDataFrame(daily, f"row_id long, name string, date long, {BARS}").coalesce(1).write.parquet(f"{root}/daily")
    spark.createDataFrame(ticks, f"bar_id long, name string, tick long, {BARS}").coalesce(1).write.parquet(f"{root}/ticks")
    for folder, table in (("daily", "daily_ohlc"), ("ticks", "bar_ticks")):
        part = next(f for f in os.listdir(f"{root}/{folder}") if f.endswith(".parquet"))
        os.rename(f"{root}/{folder}/{part}", f"{root}/{table}.parquet")
    return root


def test_a_delivery_of_several_files_is_one_trigger(spark, tmp_path):
    rows = [(i, i % 4 // 3 + i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, batch long")
    staged = replay.stage_deliveries(df, str(tmp_path), empty=[7], rows_per_file=10)
    assert staged.files_per_delivery > 2 and staged.count == len({b for _, b in rows}) + 1
    staged.release()
    seen = {}

    def keep(batch, batch_id):
        seen[batch_id] = sorted(tuple(r) for r in batch.collect())

    writer = staged.stream(df.schema).writeStream.foreachBatch(keep).option("checkpointLocation", f"{tmp_path}/progress")
    runner.run_available(spark, writer)
    batches = sorted({b for _, b in rows})
    assert seen == {k: sorted(r for r in rows if r[1] == b) for k, b in enumerate(batches)} | ({len(batches): []} if len(batches) in seen else {})


def test_deliveries_whose_rows_join_many_windows_are_split_over_cores(spark, tmp_path):
    df = spark.range(3_000).selectExpr("id", "0L AS batch")
    cores = spark.sparkContext.defaultParallelism
    assert replay.stage_deliveries(df, f"{tmp_path}/plain").files_per_delivery == 1
    assert replay.stage_deliveries(df, f"{tmp_path}/windows", fan_out=50).files_per_delivery == min(3, cores)
