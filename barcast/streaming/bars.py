"""Streaming queries over incoming bar loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.forecasting import saved
from barcast.operators.bars import get_latest_bars
from barcast.operators.returns import with_returns
from barcast.schemas import CLOSE_COLUMNS, TICKER_KEY
from barcast.scratch import materialize
from barcast.session import run_concurrently
from barcast.sources.return_table import ReturnTable
from barcast.sources.tables import Warehouse
from barcast.streaming.batches import for_each_batch


def maintain_returns(bar_loads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the daily and next-day returns of all bars received so far in `live_returns`."""
    process_batch = ReturnTable(warehouse, "live_returns").apply
    return for_each_batch(
        bar_loads.select(*CLOSE_COLUMNS), warehouse, "live_returns", process_batch
    )


def maintain_forecasts(
    bar_loads: DataFrame, models: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each model's prediction for its ticker's latest window in `next_day_forecasts`.

    Bars are never deleted, so a bar that leaves the lookback window is never needed again.
    `recent_bars` therefore stores one small row per ticker, with only the bars that its longest
    lookback requires. Replay the bars into a new warehouse after adding a model with a longer
    lookback.
    """
    recent_bars_table = warehouse.table("recent_bars")
    forecasts_table = warehouse.table("next_day_forecasts")

    def process_batch(batch_df: DataFrame) -> None:
        if recent_bars_table.exists():
            existing_bars = recent_bars_table.read().join(
                batch_df.select("ticker").distinct(), "ticker", "left_semi"
            )
            batch_df = batch_df.unionByName(
                existing_bars.select("ticker", F.inline("bars"))
            )
        latest_bars = materialize(_get_latest_bars(batch_df, models))
        returns = with_returns(latest_bars.select("ticker", F.inline("bars")))
        scores = saved.score_models(models, returns, newest_only=True)
        run_concurrently(
            warehouse.spark,
            lambda: recent_bars_table.upsert(latest_bars, TICKER_KEY),
            lambda: forecasts_table.upsert(scores, saved.MODEL_KEY),
        )

    return for_each_batch(
        bar_loads.select(*CLOSE_COLUMNS), warehouse, "next_day_forecasts", process_batch
    )


def _get_latest_bars(bar_loads: DataFrame, models: DataFrame) -> DataFrame:
    """Collect each ticker's latest `max(lookback) + 1` bars as `ticker, bars`.

    The extra bar is needed to compute the oldest return in the window.
    """
    max_lookbacks = models.groupBy("ticker").agg(F.max("lookback").alias("lookback"))
    recency_window = Window.partitionBy("ticker").orderBy(F.desc("dt"))
    return (
        get_latest_bars(bar_loads)
        .join(max_lookbacks, "ticker")
        .withColumn("age", F.row_number().over(recency_window) - 1)
        .filter(F.col("age") <= F.col("lookback"))
        .groupBy("ticker")
        .agg(F.collect_list(F.struct("dt", "bar_id", "close")).alias("bars"))
    )
