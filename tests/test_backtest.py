"""Tests for backtest P&L rules and the statistics derived from them."""

import itertools
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from barcast.operators import backtest, blending, bootstrap, metrics, portfolios
from barcast.plans import backtests, evaluation
from tests.building import NAN, RUN_SCHEMA, collect_column, day, table
from tests.comparing import run_query, assert_same_rows

SPLIT_RUN_SCHEMA = f"{RUN_SCHEMA}, split string"


def run(returns, predictions, experiment="e", split="test", days_apart=1):
    pairs = enumerate(zip(returns, predictions, strict=True))
    return [(experiment, "A", day(n * days_apart), *pair, split) for n, pair in pairs]


@pytest.mark.parametrize("missing", [None, NAN])
@pytest.mark.parametrize(
    "rule, expected",
    [
        (backtest.pnl_follow, [0, -0.02, -0.05, -0.05, -0.06, -0.04, -0.04]),
        (backtest.pnl_fade, [0, 0.02, 0.05, 0.05, 0.06, 0.04, 0.04]),
        (backtest.pnl_sized, [0, 0.008, 0.008, 0.008, 0.018, 0.018, 0.018]),
    ],
)
def test_rules_trade_on_previous_prediction(spark, rule, expected, missing):
    returns = [0.01, -0.02, 0.03, 0.04, -0.01, 0.02, 0.03]
    rows = run(returns, [0.002, -0.004, 0, 0.005, 0.01, missing, -0.001])
    curves = rule(table(spark, SPLIT_RUN_SCHEMA, rows)).orderBy("dt").collect()
    assert [row.cum_profit for row in curves] == pytest.approx(expected)
    assert (curves[-1].cum_actual, curves[-1].cum_predict) == pytest.approx(
        (0.1, 0.012)
    )


def test_perfect_forecast_is_always_profitable_without_lag(spark):
    runs = table(spark, SPLIT_RUN_SCHEMA, run([0.1, -0.2], [0.1, -0.2]))
    curves = backtest.pnl_follow(runs, signal_lag=0)
    assert collect_column(curves, "cum_profit") == pytest.approx([0.1, 0.3])


def test_offsetting_returns_sum_to_exactly_zero(spark):
    runs = table(spark, SPLIT_RUN_SCHEMA, run([0.1, 0.2, -0.3], [None] * 3))
    curves = backtest.compute_cumulative_curves(runs)
    assert collect_column(curves, "cum_actual")[-1] == 0
    assert collect_column(curves, "cum_predict") == [None] * 3


def test_max_drawdown_uses_earliest_peak_and_trough(spark):
    rows = run([9, 1, 0, -2, 2, -2, 1, 3], [1] * 8)
    (drawdown,) = backtest.compute_max_drawdowns(
        table(spark, SPLIT_RUN_SCHEMA, rows)
    ).collect()
    assert tuple(drawdown)[2:] == (2, day(1), day(3), day(4))


def test_identical_experiments_tie(spark):
    returns, forecast = np.random.default_rng(0).normal(size=(2, 500))
    rows = (
        run(returns, forecast, "b")
        + run(returns, forecast, "a")[::-1]
        + run(returns, 3 * forecast, "c")
    )
    runs = table(spark, SPLIT_RUN_SCHEMA, rows)
    leaderboard = metrics.build_leaderboard(runs).orderBy("experiment").collect()
    assert [(row.wins, row.place) for row in leaderboard] == [(1, 1), (1, 1), (0, 3)]
    assert portfolios.select_experiments_walk_forward(runs).first().experiment == "a"


def test_exported_rows_are_sorted_in_file_name_order(spark, medium_dir):
    files = sorted(evaluation.scatter_series(spark, medium_dir).inputFiles())
    assert sum("experiment=base/" in file for file in files) > 1
    for _, partition_files in itertools.groupby(files, key=os.path.dirname):
        seq = np.concatenate(
            [pq.read_table(file, partitioning=None)["seq"] for file in partition_files]
        )
        np.testing.assert_array_equal(seq, np.arange(len(seq)))


def test_bootstrap_interval_matches_exact_resampling_distribution(spark):
    monthly_returns = [0, 0.03, -0.011, 0.07, -0.052, 0.004]
    runs = table(spark, SPLIT_RUN_SCHEMA, run(monthly_returns, [1] * 6, days_apart=31))
    totals = np.array(
        [sum(sample) for sample in itertools.product(monthly_returns, repeat=6)]
    )
    (interval,) = bootstrap.bootstrap_profit_interval(runs).collect()
    for bound, quantile in ((interval.low, 0.025), (interval.high, 0.975)):
        assert (totals <= bound).mean() == pytest.approx(quantile, abs=0.02)
    assert (
        bootstrap.bootstrap_profit_interval(runs.repartition(3)).first()[-3:]
        == interval[-3:]
    )


def test_bootstrap_standard_error_matches_analytic_value(spark, odd_dir, odd_duck):
    expected = run_query(
        odd_duck,
        """
        SELECT experiment, ticker, count(*) AS months, sum(profit) AS total,
               sqrt(count(*)) * stddev_pop(profit) AS std_error
        FROM (SELECT experiment, ticker, date_trunc('month', dt),
                     sum(coalesce(stance * ret, 0)) AS profit
              FROM runs GROUP BY ALL)
        GROUP BY ALL HAVING count(*) >= 3 ORDER BY experiment, ticker
        """,
    )
    actual = (
        backtests.profit_bootstrap_interval(spark, odd_dir)
        .orderBy("experiment", "ticker")
        .toArrow()
    )
    assert_same_rows(actual.select(range(4)), expected.select(range(4)))
    np.testing.assert_allclose(
        actual["std_error"], expected["std_error"], rtol=0.15, atol=1e-12
    )


def test_blend_cancels_opposite_errors_and_ignores_outlier_run(spark):
    noise = np.random.default_rng(0).normal(size=40)
    forecasts = {
        "a": noise,
        "b": -3 * noise,
        "wild": np.full(40, 1e6),
        "short": noise[:29],
    }
    rows = [
        row
        for name, f in forecasts.items()
        for row in run([0] * len(f), f, name, "train")
    ]
    blend = blending.compute_blend_weights(table(spark, SPLIT_RUN_SCHEMA, rows))
    assert collect_column(blend, "weight", "experiment") == pytest.approx(
        [0.75, 0.25, 0]
    )


def test_blend_weights_minimise_mse(spark, odd_dir, odd_duck):
    errors = run_query(
        odd_duck,
        """
        SELECT ticker, experiment, dt, prediction - ret AS miss FROM scored WHERE split = 'train'
        QUALIFY count(*) OVER (PARTITION BY experiment, ticker) >= 30
        """,
    ).to_pandas()
    blends = evaluation.ensemble_weights(spark, odd_dir).toPandas()
    assert len(blends) > 0
    for ticker, ticker_errors in errors.groupby("ticker"):
        error_matrix = ticker_errors.pivot(
            index="dt", columns="experiment", values="miss"
        ).dropna()
        blend = blends[blends.ticker == ticker].set_index("experiment")
        if len(error_matrix) < 30:
            assert blend.empty
            continue
        residuals = error_matrix @ blend.weight
        assert (blend.days == len(error_matrix)).all() and (blend.weight >= 0).all()
        assert blend.weight.sum() == pytest.approx(1)
        np.testing.assert_allclose(blend.blend_mse, (residuals**2).mean())
        # Optimality condition: shifting weight to any single run cannot reduce the error.
        assert (
            error_matrix.T @ residuals >= (residuals @ residuals) * (1 - 1e-8)
        ).all()
