"""Plan shape: no row-at-a-time Python, no single-partition shuffle over unbounded rows."""

import pytest

from sevcast.plans import evaluation, incidents, monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_ranks_one_row_per_run(spark, sf0001):
    # The ranking window is global, but its input has one row per run.
    plan = _plan(evaluation.model_leaderboard(spark, sf0001))
    assert "BatchEvalPython" not in plan


def test_reads_are_pruned(spark, sf0001):
    plan = _plan(incidents.top_mocodes_by_crime(spark, sf0001))
    assert "ReadSchema: struct<record_no:bigint,crm_cd:int,mocodes:string,exported_at:timestamp>" in plan


def test_near_repeats_are_not_broadcast(spark, sf0001):
    # Both sides of the joins grow with the incidents, so neither may pass the driver.
    assert "BroadcastExchange" not in _plan(monitoring.near_repeat_incidents(spark, sf0001))
