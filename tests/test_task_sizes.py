"""Test that task sizes stay bounded and unnecessary shuffles are avoided as tables grow."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.forecasting import fit
from barcast.forecasting.experiments import build_experiment_samples
from barcast.forecasting.settings import Settings
from barcast.operators import skew
from barcast.operators.runs import with_trade_position
from barcast.plans import backtests
from barcast.schemas import RUN_KEY
from tests.building import RUN_SCHEMA, collect_column, day, make_returns, table


def max_rows_written_per_task(stored_df: DataFrame) -> int:
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1).alias("task")
    return (
        stored_df.select(task_id).groupBy("task").count().agg(F.max("count")).first()[0]
    )


def count_fits_per_task(spark, grid: list[Settings], num_funds: int) -> list[int]:
    """Count the first experiment's fits assigned to each task, given 3000 samples per fund."""
    rows = [
        (settings.experiment, f"T{n}", False, 3000, 1)
        for settings in grid
        for n in range(num_funds)
    ]
    schema = "experiment string, ticker string, held_back boolean, samples long, features int"
    partitioned_df = fit._partition_by_cost(
        table(spark, schema, rows), None, grid, list(RUN_KEY), 1
    )
    assignments = partitioned_df.select(
        "experiment", F.spark_partition_id().alias("task")
    ).toPandas()
    return list(
        assignments[assignments.experiment == grid[0].experiment].task.value_counts()
    )


def test_trade_position_with_zero_signal_lag_avoids_shuffle(spark, capsys):
    forecasts = [0.1, -0.1, 0.0, None]
    runs_df = table(
        spark, RUN_SCHEMA, [("e", "T", day(n), 0.1, p) for n, p in enumerate(forecasts)]
    )
    trades_df = with_trade_position(runs_df, signal_lag=0)
    trades_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_column(trades_df, "stance") == [1, -1, 0, 0]


@pytest.mark.parametrize(
    "write, curves",
    [
        (backtests.write_follow_chart, 3),
        (backtests.write_fade_chart, 4),
        (backtests.write_period_chart, 5),
    ],
)
def test_chart_write_parallelism_scales_with_row_count(
    spark, warehouse, monkeypatch, write, curves
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    rows = [
        ("e", f"T{run}", n, day(n), 0.01, 0.02, "train" if n < 7 else "test")
        for run in range(200)
        for n in range(10)
    ]
    chart_df = write(table(spark, "stored_predictions", rows), warehouse)
    assert chart_df.count() == curves * len(rows)
    assert max_rows_written_per_task(chart_df) <= 2000
