"""Build training samples for experiments.

`series` has columns `ticker, dt, ret, label`. The input `ret` is the daily return, and `label` is
the next day's return.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.forecasting.settings import Settings
from barcast.functions.literals import literal_map
from barcast.functions.times import date_ordered_window, full_series_window
from barcast.operators.samples import (
    chronological_split,
    build_lookback_windows,
    to_sequences,
    split_validation_tail,
)
from barcast.operators.skew import repartition_by_keys
from barcast.schemas import RUN_KEY, TICKER_KEY


def build_experiment_samples(series: DataFrame, grid: Sequence[Settings]) -> DataFrame:
    """Return every experiment's windows as `experiment, ticker, start_dt, dt, split, x, label`.

    Each series is sorted once for the whole grid, and each window is built once for all the
    experiments with the same lookback.
    """
    lookbacks = {settings.lookback for settings in grid} or {1}
    experiment_cases = [
        F.when(
            F.col("lookback") == lookback,
            F.lit(
                [
                    settings.experiment
                    for settings in grid
                    if settings.lookback == lookback
                ]
            ),
        )
        for lookback in sorted(lookbacks)
    ]
    if len(grid) > 1:
        # A grid multiplies the rows in each task, which adaptive query execution cannot anticipate.
        series = repartition_by_keys(series, TICKER_KEY, series.count() * len(grid))
    sequences = to_sequences(series, ["ret"])
    windows = build_lookback_windows(sequences, sorted(lookbacks))
    exploded_df = windows.withColumn(
        "experiment", F.explode(F.coalesce(*experiment_cases).cast("array<string>"))
    )
    return assign_experiment_splits(exploded_df, grid).select(
        *RUN_KEY, "start_dt", "dt", "split", "x", "label"
    )


def assign_experiment_splits(windows: DataFrame, grid: Sequence[Settings]) -> DataFrame:
    """Add a `split` column, using the validation fraction configured for each `experiment`."""
    validation_fractions = literal_map(
        {s.experiment: s.validation_split for s in grid}, "double"
    )
    return split_validation_tail(
        chronological_split(windows), validation_fractions[F.col("experiment")]
    )


def build_yearly_windows(series: DataFrame, lookback: int) -> DataFrame:
    """Return all windows as `ticker, year, dt, x, label, label_year`.

    `label_year` is the year in which the window's label becomes known.
    """
    label_year = F.year(F.lead("dt").over(date_ordered_window(TICKER_KEY)))
    with_label_year = repartition_by_keys(series, TICKER_KEY).withColumn(
        "label_year", label_year
    )
    windows = build_lookback_windows(to_sequences(with_label_year, ["ret"]), lookback)
    return windows.select(
        "ticker", F.year("dt").alias("year"), "dt", "x", "label", "label_year"
    )


def build_walk_forward_samples(windows: DataFrame) -> DataFrame:
    """Build an expanding training set per ticker and `year` from `build_yearly_windows` output.

    Each year's set contains only the windows whose labels were known in earlier years.
    """
    later_years = F.filter("years", lambda year: year > F.col("label_year"))
    return (
        windows.withColumn(
            "years", F.collect_set("year").over(full_series_window(TICKER_KEY))
        )
        .withColumn("year", F.explode(later_years))
        .select("ticker", "year", "dt", "x", "label", F.lit("train").alias("split"))
    )


def format_results(scored_df: DataFrame) -> DataFrame:
    """Match the result table schema: cast `prediction` to float and rename `label` to `ret`."""
    cast_df = scored_df.withColumn("prediction", F.col("prediction").cast("float"))
    return cast_df.withColumnRenamed("label", "ret")
