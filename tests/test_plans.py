"""The physical plans keep to built-in operators and parallel shapes."""

from __future__ import annotations

import pytest

from crossbar.plans import daily_signals, tick_signals
from crossbar.sources.tables import daily_ohlc


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_crossover_runs_without_python_or_single_partition(spark, small):
    plan = plan_of(tick_signals.crossover_rows_global(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan
    assert "hashpartitioning(_b" in plan


def test_calendar_crossover_is_built_in_and_prunes_columns(spark, small):
    df = daily_signals.crossover_calendar(spark, small)
    plan = plan_of(df)
    assert "Python" not in plan and "SinglePartition" not in plan
    assert "ReadSchema: struct<name:string,date:bigint,close:double>" in plan


def test_recent_filter_reaches_the_scan(spark, small):
    plan = plan_of(daily_signals.filter_recent(spark, small))
    assert "GreaterThan(date,1751328000)" in plan


def test_interval_join_is_an_equi_join(spark, small):
    plan = plan_of(tick_signals.interval_join(spark, small))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_snapshot_sweep_windows_rows_per_time_bucket(spark, small):
    """Rows are windowed per time bucket; only the per-bucket totals (one row
    per bucket of 16,384 ticks) are gathered to carry running sums across."""
    plan = plan_of(tick_signals.crossover_snapshot(spark, small))
    assert "Python" not in plan
    assert "hashpartitioning(_bk" in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "_tot_" in lines[i + 1]


@pytest.mark.parametrize("build", [daily_signals.window_collect, daily_signals.array_mean, daily_signals.time_window_udf])
def test_window_lists_move_each_bar_once(spark, small, build):
    plan = plan_of(build(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan


def test_changed_windows_are_summed_where_their_bars_are(spark, small):
    changes = daily_signals.calendar_changes(daily_ohlc(spark, small, ["name", "date", "close", "batch"]))
    assert plan_of(changes).count("Exchange hashpartitioning") == 2


def test_tick_bars_of_a_name_move_once(spark, small):
    assert plan_of(tick_signals.crossover_snapshot_keyed(spark, small)).count("Exchange hashpartitioning") == 1
