"""Jobs that backfill the streaming tables by replaying archived inputs.

Each input is written to `<out_dir>/landing/<input>`. After the backfill, the corresponding job in
`updates` processes any new files that land there.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from barcast.sources.inputs import read_input
from barcast.sources.tables import Warehouse
from barcast.streaming import updates

NUM_DELIVERIES = 3
# The column that defines arrival order for each input table.
ARRIVAL_ORDER_COLUMNS = {
    "quote_lines": "fetch_id",
    "component_bars": "bar_id",
    "window_scores": "score_id",
    "stored_predictions": "row_index",
}


def stream_quotes_to_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a bar table from the quote feed, handling restatements and late-arriving files."""
    bars = _replay_deliveries(
        data_dir, ["quote_lines"], updates.update_live_bars, Warehouse(spark, out_dir)
    )
    return bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "fetch_id")


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the quote feed by hour for malformed lines and error pages."""
    return _replay_deliveries(
        data_dir, ["quote_lines"], updates.update_feed_health, Warehouse(spark, out_dir)
    )


def stream_daily_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily and next-day returns, recomputing them when a bar is late or corrected."""
    warehouse = Warehouse(spark, out_dir)
    returns = _replay_deliveries(
        data_dir, ["component_bars"], updates.update_live_returns, warehouse
    )
    return returns.select(*BAR_KEY, "ret", "next_ret")


def stream_next_day_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each saved model's forecast for the next trading day as bars arrive."""
    models = read_input(spark, data_dir, "saved_models")
    update_fn = partial(updates.update_next_day_forecasts, models=models)
    return _replay_deliveries(
        data_dir, ["component_bars"], update_fn, Warehouse(spark, out_dir)
    )


def stream_forecast_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join forecasts to realized returns and track error per experiment and month."""
    inputs = ["window_scores", "component_bars"]
    return _replay_deliveries(
        data_dir, inputs, updates.update_monthly_outcomes, Warehouse(spark, out_dir)
    )


def stream_running_profit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each run's cumulative return, profits and next position as predictions arrive."""
    warehouse = Warehouse(spark, out_dir)
    return _replay_deliveries(
        data_dir, ["stored_predictions"], updates.update_running_profit, warehouse
    )


def _replay_deliveries(
    data_dir: str,
    inputs: Sequence[str],
    update_fn: Callable[..., DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    """Write archived tables to landing folders in several deliveries, running `update_fn` on each.

    The stream stops after every delivery and resumes from its checkpoint for the next one.
    """
    landing_dirs = [warehouse.path_of(f"landing/{name}") for name in inputs]
    input_splits = [
        _split_into_ranges(
            ARRIVAL_ORDER_COLUMNS[name],
            read_input(warehouse.spark, data_dir, name),
            NUM_DELIVERIES,
        )
        for name in inputs
    ]
    for delivery in zip(*input_splits):
        for rows, landing_dir in zip(delivery, landing_dirs):
            rows.write.parquet(landing_dir, mode="append")
        result_df = update_fn(warehouse, *landing_dirs)
    return result_df


def _split_into_ranges(
    column: str, rows: DataFrame, num_splits: int
) -> list[DataFrame]:
    """Split all of `rows` into consecutive ranges of `column` with roughly equal row counts."""
    quantiles = [i / num_splits for i in range(num_splits)]
    lower_bounds = (
        rows.agg(F.percentile_approx(column, quantiles, 100)).first()[0]
        or [0] * num_splits
    )
    bound_conditions = [
        F.lit(True),
        *(F.col(column) >= bound for bound in lower_bounds[1:]),
        F.lit(False),
    ]
    return [
        rows.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(bound_conditions)
    ]
