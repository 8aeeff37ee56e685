"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from barcast.cli import discover_jobs


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job_name: str, mode: str = "simple") -> str:
        discover_jobs()[job_name](spark, data_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "naive_forecast_backtest",
        "lookback_samples",
        "chronological_split",
        "strategy_summary",
        "strategy_drawdowns",
        "lookahead_audit",
        "degenerate_runs",
        "pnl_sized",
    ],
)
def test_series_jobs_shuffle_once_to_deduplicate_and_once_to_sort(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 2
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "forward_filled_closes",
        "missing_trading_days",
        "fund_basket_tracking",
        "member_correlations",
        "experiment_pair_test",
        "panel_sequences",
        "symbol_coverage",
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_returns_scan_prunes_unused_columns(plan_of):
    assert "struct<bar_id:bigint,ticker:string,dt:date,close:double>" in plan_of(
        "simple_returns"
    )


def test_split_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(split,test)" in plan_of("experiment_leaderboard", "formatted")
