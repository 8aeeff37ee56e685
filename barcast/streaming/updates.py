"""Incremental streaming jobs that process the Parquet files added since their last run.

Schedule them according to the required data freshness. Each returns the table that it maintains.
"""

from pyspark.sql import DataFrame

from barcast.sources.tables import Warehouse
from barcast.streaming import bars, outcomes, quotes
from barcast.streaming.batches import run_available_now, read_input_stream


def update_live_bars(warehouse: Warehouse, lines_dir: str) -> DataFrame:
    """Upsert new quote lines into `live_bars` and quarantine the invalid ones."""
    lines_stream = read_input_stream(warehouse.spark, lines_dir, "quote_lines")
    run_available_now(warehouse.spark, quotes.maintain_bars(lines_stream, warehouse))
    return warehouse.table("live_bars").read()


def update_feed_health(warehouse: Warehouse, lines_dir: str) -> DataFrame:
    """Aggregate new quote lines into the hourly counts in `feed_health`."""
    lines_stream = read_input_stream(warehouse.spark, lines_dir, "quote_lines")
    run_available_now(
        warehouse.spark, quotes.maintain_feed_health(lines_stream, warehouse)
    )
    return warehouse.table("feed_health").read()


def update_live_returns(warehouse: Warehouse, bars_dir: str) -> DataFrame:
    """Apply new bars to `live_returns`, also recomputing the adjacent rows."""
    bars_stream = read_input_stream(warehouse.spark, bars_dir, "component_bars")
    run_available_now(warehouse.spark, bars.maintain_returns(bars_stream, warehouse))
    return warehouse.table("live_returns").read()


def update_next_day_forecasts(
    warehouse: Warehouse, bars_dir: str, models: DataFrame
) -> DataFrame:
    """Refresh `next_day_forecasts` for the models whose tickers have new bars."""
    bars_stream = read_input_stream(warehouse.spark, bars_dir, "component_bars")
    run_available_now(
        warehouse.spark, bars.maintain_forecasts(bars_stream, models, warehouse)
    )
    return warehouse.table("next_day_forecasts").read()


def update_monthly_outcomes(
    warehouse: Warehouse, scores_dir: str, bars_dir: str
) -> DataFrame:
    """Update the forecast outcomes in `monthly_outcomes` from new scores and bars."""
    scores_stream = read_input_stream(warehouse.spark, scores_dir, "window_scores")
    bars_stream = read_input_stream(warehouse.spark, bars_dir, "component_bars")
    run_available_now(
        warehouse.spark,
        outcomes.maintain_outcomes(scores_stream, bars_stream, warehouse),
    )
    return warehouse.table("monthly_outcomes").read()


def update_running_profit(warehouse: Warehouse, predictions_dir: str) -> DataFrame:
    """Add new prediction rows to each run's totals in `running_profit`."""
    predictions_stream = read_input_stream(
        warehouse.spark, predictions_dir, "stored_predictions"
    )
    run_available_now(
        warehouse.spark, outcomes.maintain_running_profit(predictions_stream, warehouse)
    )
    return warehouse.table("running_profit").read()
