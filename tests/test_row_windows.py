"""Row-count windows on small frames built here, checked by brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crossbar.operators import moving

SCHEMA = "bar_id long, name string, tick long, close double"


def brute_crossover(rows, short, long, keyed=True):
    """Expected rows by direct computation on exact decimals."""
    series = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        close = r[3]
        if close is None or close != close or close in (float("inf"), float("-inf")):
            continue
        series.setdefault(r[1] if keyed else 0, []).append(r)
    out = {}
    for bars in series.values():
        for i in range(long - 1, len(bars)):
            s = sum(Decimal(repr(b[3])) for b in bars[i - short + 1:i + 1])
            l_ = sum(Decimal(repr(b[3])) for b in bars[i - long + 1:i + 1])
            out[bars[i][0]] = (float(s / short), float(l_ / long), s * long > l_ * short)
    return out


def as_map(df):
    return {r["bar_id"]: (r["ma_short"], r["ma_long"], r["buy"]) for r in df.collect()}


def test_warm_up_counts(spark):
    rows, bar = [], 0
    for name, n in (("A", 0), ("B", 49), ("C", 50), ("D", 51)):
        for i in range(n):
            rows.append((bar, name, i, 10.0 + i % 7))
            bar += 1
    out = moving.row_crossover(spark.createDataFrame(rows, SCHEMA), ["name"], ["tick", "bar_id"], short=20, long=50)
    counts = {r["name"]: r["count"] for r in out.groupBy("name").count().collect()}
    assert counts == {"C": 1, "D": 2}


def test_flat_prices_are_not_a_buy(spark):
    rows = [(i, "X", i, 0.1) for i in range(50)]
    out = moving.row_crossover(spark.createDataFrame(rows, SCHEMA), ["name"], ["tick", "bar_id"]).collect()
    assert len(out) == 1 and out[0]["buy"] is False


def test_equal_ticks_follow_bar_id(spark):
    rows = [(10 - i, "X", 0, float(i)) for i in range(3)]
    out = moving.sma_rows(spark.createDataFrame(rows, SCHEMA), ["name"], ["tick", "bar_id"], n=2).collect()
    # Order is bar_id 8, 9, 10 with closes 2, 1, 0.
    assert sorted((r["bar_id"], r["ma"]) for r in out) == [(9, 1.5), (10, 0.5)]


def random_bars(seed, n=600, names=("A", "B", None, " a")):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        close = round(rng.uniform(5, 15), 2)
        odd = rng.random()
        if odd < 0.03:
            close = None
        elif odd < 0.05:
            close = float("nan")
        elif odd < 0.06:
            close = float("inf")
        rows.append((i, rng.choice(names), rng.randrange(0, n // 3), close))
    return rows


@pytest.mark.parametrize("bucket_rows", [None, 49, 64, 1000])
def test_keyed_matches_brute_force_for_any_bucket(spark, bucket_rows):
    rows = random_bars(7)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = as_map(moving.row_crossover(df, ["name"], ["tick", "bar_id"], bucket_rows=bucket_rows))
    want = brute_crossover(rows, 20, 50)
    assert got.keys() == want.keys()
    for k, (s, l_, b) in want.items():
        assert got[k][2] == b and got[k][0] == pytest.approx(s, rel=1e-12) and got[k][1] == pytest.approx(l_, rel=1e-12)


def test_one_series_mixes_names(spark):
    rows = random_bars(11, n=300)
    got = as_map(moving.row_crossover(spark.createDataFrame(rows, SCHEMA), [], ["tick", "bar_id"], bucket_rows=60))
    want = brute_crossover(rows, 20, 50, keyed=False)
    assert {k: v[2] for k, v in got.items()} == {k: v[2] for k, v in want.items()}


def test_result_does_not_depend_on_partitioning(spark):
    rows = random_bars(3)
    base = spark.createDataFrame(rows, SCHEMA)
    a = as_map(moving.row_crossover(base.repartition(1), ["name"], ["tick", "bar_id"]))
    b = as_map(moving.row_crossover(base.repartition(13, "tick"), ["name"], ["tick", "bar_id"], bucket_rows=77))
    assert a == b


def test_skip_and_tumble(spark):
    rows = [(i, "A" if i % 2 else None, i, float(i)) for i in range(9)]
    df = spark.createDataFrame(rows, SCHEMA)
    skipped = sorted(r["bar_id"] for r in moving.skip_rows(df, ["name"], ["tick", "bar_id"], 2).collect())
    # A holds bar_ids 1, 3, 5, 7 and the NULL name 0, 2, 4, 6, 8.
    assert skipped == [4, 5, 6, 7, 8]
    runs = moving.tumble_rows(df, ["name"], ["tick", "bar_id"], 2, ["bar_id"]).collect()
    assert sorted((r["name"], r["run"], r["bar_id_1"], r["bar_id_2"]) for r in runs if r["name"]) == [("A", 1, 1, 3), ("A", 2, 5, 7)]
    assert sorted((r["run"], r["bar_id_1"], r["bar_id_2"]) for r in runs if r["name"] is None) == [(1, 0, 2), (2, 4, 6)]


def test_composed_form_equals_direct_flag(spark):
    """Two moving means merged, 30 rows skipped and paired give the crossover flag."""
    rows = random_bars(5)
    df = spark.createDataFrame(rows, SCHEMA)
    sums = moving.moving_sums(df, ["name"], ["tick", "bar_id"], "close", [20, 50])
    branches = [
        sums.where(F.col(f"full_{n}")).select("name", "tick", "bar_id", F.col(f"sum_{n}").alias("units"), F.lit(n).alias("n"))
        for n in (20, 50)
    ]
    merged = moving.merge_branches(branches, ["name"], ["tick", "bar_id"], ordered=False)
    pairs = moving.tumble_rows(merged, ["name"], ["tick", "bar_id", "branch"], 2, ["bar_id", "units", "n"], skip=30).collect()
    composed = {r["bar_id_1"]: r["units_1"] * r["n_2"] > r["units_2"] * r["n_1"] for r in pairs}
    assert all(r["bar_id_1"] == r["bar_id_2"] for r in pairs)
    want = {k: v[2] for k, v in brute_crossover(rows, 20, 50).items()}
    assert composed == want


def test_count_windows_step(spark):
    rows = [(i, "A", i, float(i)) for i in range(75)]
    out = moving.count_windows(
        spark.createDataFrame(rows, SCHEMA), ["name"], ["tick", "bar_id"], "close", 50, 10,
        lambda arr: F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.size(arr),
    ).collect()
    assert sorted((r["bar_id"], r["value"]) for r in out) == [(49, 24.5), (59, 34.5), (69, 44.5)]


def test_hot_symbol_is_split_across_buckets(spark):
    """A symbol holding most rows is windowed in many buckets, not one task."""
    from crossbar.operators import rows as row_ops

    data = [(i, "HOT" if i % 3 else f"S{i % 7}", i, 1.0) for i in range(3000)]
    df = spark.createDataFrame(data, SCHEMA)
    indexed, total = row_ops.dense_index(df, ["name", "tick", "bar_id"])
    spread = row_ops.with_halo(indexed, 49, 250)
    hot_buckets = spread.where((F.col("name") == "HOT") & (F.col("_copy") == 0)).select("_b").distinct().count()
    assert total == 3000 and hot_buckets >= 7
    biggest = spread.groupBy("_b").count().agg(F.max("count")).first()[0]
    assert biggest <= 250 + 49
