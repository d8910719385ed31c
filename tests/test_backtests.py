"""Cleaning of deliveries, and trades and returns across bucket borders, against plain Python."""

from __future__ import annotations

import random
from fractions import Fraction

from crossbar.operators import backtest, cleaning
from crossbar.plans import backtests, bar_tables

DAILY = (
    "row_id long, name string, date long, open double, high double, low double, close double, volume long, batch long"
)


def series(seed=4):
    rng = random.Random(seed)
    rows = [(name, day, float(rng.randrange(0, 6))) for name, n in (("A", 90), ("B", 3), ("C", 41), (None, 25)) for day in range(n)]
    rows += [("D", day, 1.0 + day) for day in range(60)]  # one run over many buckets
    return rows


def flags(closes, short, long):
    mean = lambda i, n: Fraction(sum(map(int, closes[i - n + 1 : i + 1])), n)
    return [i >= long - 1 and mean(i, short) > mean(i, long) for i in range(len(closes))]


def test_runs_join_across_buckets(spark):
    rows = series()
    df = spark.createDataFrame(rows, "name string, day long, close double")
    want = []
    for name in ("A", "B", "C", None, "D"):
        closes = [c for n, _, c in rows if n == name]
        buy = flags(closes, 2, 4)
        for i in range(len(buy)):
            if buy[i] and not (i and buy[i - 1]):
                end = next((j for j in range(i, len(buy)) if not buy[j]), None)
                want.append((name, i, closes[i], end, closes[end] if end is not None else None, (end or len(buy)) - i))
    for bucket_rows in (5, 8, 1000):
        runs = backtest.signal_runs(df, ["name"], ["day"], ["day", "close"], 2, 4, bucket_rows=bucket_rows)
        got = runs.selectExpr("entry.name", "entry.day", "entry.close", "exit.day", "exit.close", "bars").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want)), bucket_rows


def test_steps_match_python_in_any_buckets(spark):
    rows = series(9)
    df = spark.createDataFrame(rows, "name string, day long, close double")
    want = []
    for name in ("A", "B", "C", None, "D"):
        closes = [c for n, _, c in rows if n == name]
        for i in range(5, len(closes)):
            if closes[i - 1]:
                want.append((name, i, closes[i] / closes[i - 1] - 1, *(int(sum(closes[i - n : i])) * 10**6 for n in (1, 2, 5))))
    for bucket_rows in (6, 11, 1000):
        steps = backtest.next_returns(df, ["name"], ["day"], [1, 2, 5], judged_from=5, bucket_rows=bucket_rows)
        got = steps.select("name", "day", "step_return", "last_1", "last_2", "last_5").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want)), bucket_rows


def test_kept_and_set_aside_rows_are_the_input(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    # Made-up deliveries: corrections, padded and lower-case names, and rows without a usable name or close.
    rows = [
        (1, " abc ", 5, 1.0, 1.0, 1.0, 7.0, 1, 1),
        (2, "ABC", 5, nan, 1.0, 1.0, 8.0, 1, 3),
        (3, "Abc", 5, 1.0, 1.0, 1.0, 9.0, 1, 2),
        (4, "ABC", 5, 1.0, 1.0, 1.0, None, 1, 9),
        (5, "\tabc", 5, 1.0, 1.0, 1.0, 2.0, None, 1),
        (6, "straße", 6, 1.0, 1.0, 1.0, 2.0, None, 1),
        (7, "  ", 6, 1.0, 1.0, 1.0, 2.0, None, 1),
        (8, None, 6, 1.0, 1.0, 1.0, 2.0, None, 1),
        (9, "X", 6, 1.0, 1.0, 1.0, inf, None, 1),
        (10, "X", 6, 1.0, 1.0, 1.0, nan, None, 1),
    ]
    spark.createDataFrame(rows, DAILY).write.parquet(f"{tmp_path}/daily_ohlc.parquet")
    bars = bar_tables.clean_daily_bars(spark, str(tmp_path), f"{tmp_path}/clean")
    assert {(r["row_id"], r["name"]) for r in bars.collect()} == {(2, "ABC"), (5, "\tABC"), (6, "STRAßE")}
    status = {r["row_id"]: (r["status"], r["name"]) for r in spark.read.parquet(f"{tmp_path}/clean").collect()}
    assert len(status) == len(rows)
    assert {i for i, (s, _) in status.items() if s == cleaning.REPLACED} == {1, 3}
    assert all(status[r[0]] == (cleaning.INVALID, r[1]) for r in rows if r[0] in (4, 7, 8, 9, 10))
    assert sorted(map(repr, cleaning.standing_bars(bars).collect())) == sorted(map(repr, bars.select("name", "date", "close").collect()))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DAILY).write.parquet(f"{tmp_path}/daily_ohlc.parquet")
    sweep = backtests.window_size_sweep(spark, str(tmp_path)).collect()
    assert len(sweep) == 15 and all(r["bars"] == r["buys"] == 0 and r["buy_return"] is None for r in sweep)
    for job in (backtests.signal_trades, backtests.walk_forward_sizes, backtests.strategy_returns, bar_tables.missing_bars):
        assert job(spark, str(tmp_path)).count() == 0
