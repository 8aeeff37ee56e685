"""Backtest jobs that compute profit curves and trading statistics from forecasts."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.numbers import denoised_columns
from barcast.operators import backtest, bootstrap, portfolios, scores
from barcast.operators.reshape import melt_curves
from barcast.operators.returns import (
    compute_current_returns,
    compute_point_in_time_returns,
)
from barcast.operators.runs import clean_runs, filter_by_splits, repartition_for_chart
from barcast.operators.series import filter_date_range
from barcast.operators.skew import find_large_groups
from barcast.plans.common import (
    STUDY_AFTER,
    STUDY_BEFORE,
    load_stock_labels,
    load_stored_runs,
)
from barcast.schemas import BAR_KEY, CROSS_SECTION_KEY, RUN_KEY, TICKER_KEY
from barcast.sources.inputs import read_input
from barcast.sources.tables import Table, Warehouse

PERIODS = ("training", "test", "unknown")


def write_chart_table(
    curves: DataFrame, table: Table, run_id: str | None = None
) -> DataFrame:
    """Overwrite `table` with the curves as one row per point, partitioned by experiment."""
    points = melt_curves(backtest.select_curve_columns(curves), [*RUN_KEY, "dt"])
    return table.replace(points, ["experiment"], run_id)


def write_follow_chart(
    predictions: DataFrame,
    warehouse: Warehouse,
    signal_lag: int = 1,
    splits: Sequence[str] = (),
) -> DataFrame:
    """Write `follow_chart`: cumulative return, forecast and profit from following the forecast.

    Each row trades on the prediction `signal_lag` rows earlier. If `splits` is given, only those
    splits are included.
    """
    curves = backtest.pnl_follow(
        _prepare_chart_runs(filter_by_splits(predictions, splits)), RUN_KEY, signal_lag
    )
    return write_chart_table(curves, warehouse.table("follow_chart"))


def write_fade_chart(
    predictions: DataFrame,
    warehouse: Warehouse,
    signal_lag: int = 1,
    splits: Sequence[str] = (),
) -> DataFrame:
    """Write `fade_chart`: curves for trading against the forecast, with fixed and scaled sizing."""
    curves = backtest.compute_fade_curves(
        _prepare_chart_runs(filter_by_splits(predictions, splits)), RUN_KEY, signal_lag
    )
    return write_chart_table(curves, warehouse.table("fade_chart"))


def write_period_chart(
    predictions: DataFrame,
    warehouse: Warehouse,
    periods: Sequence[str] = PERIODS,
    signal_lag: int = 1,
) -> DataFrame:
    """Write `period_chart`: all curves for the given periods, reset at the start of each period."""
    curves = backtest.compute_period_curves(
        _prepare_chart_runs(predictions), signal_lag
    )
    points = melt_curves(
        curves.filter(F.col("period").isin(list(periods))), [*RUN_KEY, "period", "dt"]
    )
    return warehouse.table("period_chart").replace(points, ["experiment", "period"])


def follow_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write chart data for following each stored forecast."""
    predictions = read_input(spark, data_dir, "stored_predictions")
    return write_follow_chart(predictions, Warehouse(spark, out_dir))


def fade_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write chart data for trading against each stored forecast."""
    predictions = read_input(spark, data_dir, "stored_predictions")
    return write_fade_chart(predictions, Warehouse(spark, out_dir))


def in_and_out_of_sample_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write separate chart data for the training and test periods of each stored run."""
    predictions = read_input(spark, data_dir, "stored_predictions")
    return write_period_chart(predictions, Warehouse(spark, out_dir))


def backtest_naive_forecast(
    loads: DataFrame,
    after: datetime.date = STUDY_AFTER,
    before: datetime.date = STUDY_BEFORE,
) -> DataFrame:
    """Compute profit curves from loaded bars, using today's return as the forecast for tomorrow."""
    forecasts = filter_date_range(compute_current_returns(loads), after, before).select(
        *BAR_KEY, F.col("next_ret").alias("ret"), F.col("ret").alias("prediction")
    )
    curves = backtest.pnl_follow(forecasts.dropna(), TICKER_KEY)
    return curves.withColumns(denoised_columns("ret", "prediction"))


def naive_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive forecast baseline on stock bars over the study period."""
    return backtest_naive_forecast(read_input(spark, data_dir, "component_bars"))


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profit from following each stock's last return: point-in-time vs. restated."""
    loads = read_input(spark, data_dir, "component_bars")
    return backtest.compare_known_and_restated_profit(
        compute_point_in_time_returns(loads)
    )


def realigned_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the time alignment of stored predictions and report the effect on profit."""
    experiments = read_input(spark, data_dir, "experiments")
    return backtest.compute_realigned_profit(
        load_stored_runs(spark, data_dir), experiments
    )


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return and risk per run for the three trading strategies and buy-and-hold."""
    return backtest.strategy_summary(load_stored_runs(spark, data_dir))


def strategy_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's maximum drawdown, with its start and recovery dates."""
    return backtest.compute_max_drawdowns(load_stored_runs(spark, data_dir))


def signal_lag_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit across signal lags and minimum forecast magnitudes."""
    return backtest.sweep_signal_lags(load_stored_runs(spark, data_dir))


def profit_after_costs(
    spark: SparkSession, data_dir: str, cost: float = backtest.COST_PER_UNIT_TRADED
) -> DataFrame:
    """Compute each run's follow-strategy profit net of trading costs, and its break-even cost."""
    return backtest.compute_profit_after_costs(load_stored_runs(spark, data_dir), cost)


def profit_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each experiment's returns and trading profits by month, by year and overall."""
    return backtest.aggregate_profit_by_period(load_stored_runs(spark, data_dir))


def profit_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each run's profit by resampling its months."""
    return bootstrap.bootstrap_profit_interval(load_stored_runs(spark, data_dir))


def portfolio_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an equal-weight portfolio of each experiment's tickers against buy-and-hold."""
    return portfolios.compute_equal_weight_curve(load_stored_runs(spark, data_dir))


def long_short_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day, go long the stocks with the highest logged forecasts and short the lowest."""
    score_log = read_input(spark, data_dir, "window_scores")
    runs = scores.attach_predictions(
        load_stock_labels(spark, data_dir), scores.current_scores(score_log)
    )
    large_cross_sections = find_large_groups(
        score_log.withColumnRenamed("end_dt", "dt"), CROSS_SECTION_KEY
    )
    return portfolios.long_short_curve(runs, large_cross_sections)


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year, trade each ticker using the experiment that forecast it best the previous year."""
    return portfolios.select_experiments_walk_forward(load_stored_runs(spark, data_dir))


def _prepare_chart_runs(predictions: DataFrame) -> DataFrame:
    return repartition_for_chart(clean_runs(predictions), predictions.count())
