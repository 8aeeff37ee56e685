"""Per-series hyperparameter search by successive halving (Jamieson and Talwalkar, 2016).

Every trial trains for a few epochs. The best third of each series' trials then resume from their
weights for three times as many epochs, and so on. Each rung is one Spark job over all series.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.forecasting.fit import continue_fitting, fit_forecasters
from barcast.forecasting.settings import Settings
from barcast.functions.literals import literal_map
from barcast.operators.samples import (
    chronological_split,
    filter_complete_samples,
    build_lookback_windows,
    to_sequences,
    split_validation_tail,
)
from barcast.operators.skew import repartition_by_keys
from barcast.schemas import RUN_KEY, TICKER_KEY
from barcast.scratch import materialize

REDUCTION_FACTOR = 3
RUNGS = 3
INITIAL_EPOCHS = 2
BATCH_DIVISORS = (1, 4)


def build_trial_grid(experiments: Sequence[Settings]) -> list[Settings]:
    """Expand each experiment into trials at its own batch size and at a smaller one."""
    return [
        settings.but(experiment=f"{settings.experiment}/batch{size}", batch_size=size)
        for settings in experiments
        for size in sorted(
            {max(1, settings.batch_size // divisor) for divisor in BATCH_DIVISORS}
        )
    ]


def build_shared_windows(series_df: DataFrame, trials: Sequence[Settings]) -> DataFrame:
    """Build complete windows at the longest lookback, so all trials are scored on the same days."""
    max_lookback = max((trial.lookback for trial in trials), default=1)
    windows_df = build_lookback_windows(
        to_sequences(repartition_by_keys(series_df, TICKER_KEY), ["ret"]), max_lookback
    )
    samples_df = filter_complete_samples(
        split_validation_tail(chronological_split(windows_df))
    )
    return samples_df.select("ticker", "dt", "split", "x", "label")


def build_trial_samples(windows_df: DataFrame, models: DataFrame) -> DataFrame:
    """Join `build_shared_windows` output to models on ticker and truncate to each lookback."""
    return _truncate_to_lookback(
        windows_df.join(models.select(*RUN_KEY, "lookback"), "ticker")
    )


def successive_halving(
    windows_df: DataFrame,
    trials: Sequence[Settings],
    num_rungs: int = RUNGS,
    initial_epochs: int = INITIAL_EPOCHS,
) -> DataFrame:
    """Run the search and return one model row per ticker, trial and `rung` reached.

    Each row holds the weights from its rung's best epoch. `epochs` is the cumulative number of
    epochs those weights were trained for.
    """

    def get_rung_settings(rung: int) -> list[Settings]:
        return [
            trial.but(epochs=initial_epochs * REDUCTION_FACTOR ** (rung - 1))
            for trial in trials
        ]

    lookback_map = literal_map(
        {trial.experiment: trial.lookback for trial in trials}, "int"
    )
    samples_df = _truncate_to_lookback(
        windows_df.select("*", F.explode(lookback_map).alias("experiment", "lookback"))
    )
    fitted_df = fit_forecasters(samples_df, get_rung_settings(1), keep_best=True)
    rung_dfs = [
        materialize(
            fitted_df.withColumns({"rung": F.lit(1), "epochs": F.col("kept_epoch")})
        )
    ]
    rank_window = Window.partitionBy("ticker").orderBy(
        F.asc_nulls_last("val_loss"), "experiment"
    )
    for rung in range(2, num_rungs + 1):
        num_promoted = math.ceil(len(trials) / REDUCTION_FACTOR ** (rung - 1))
        ranked_df = rung_dfs[-1].withColumn("place", F.row_number().over(rank_window))
        promoted_df = ranked_df.filter(F.col("place") <= num_promoted)
        samples_df = build_trial_samples(windows_df, promoted_df)
        fitted_df = continue_fitting(
            samples_df, promoted_df, get_rung_settings(rung), keep_best=True
        )
        progress_cols = {
            "rung": F.lit(rung),
            "epochs": F.col("epochs") + F.col("kept_epoch"),
        }
        joined_df = fitted_df.join(
            promoted_df.select(*RUN_KEY, "epochs"), list(RUN_KEY)
        )
        rung_dfs.append(materialize(joined_df.withColumns(progress_cols)))
    return reduce(DataFrame.unionByName, rung_dfs)


def select_best_trials(results_df: DataFrame) -> DataFrame:
    """Return the `successive_halving` row with the lowest validation loss for each ticker."""
    sort_key = F.struct(F.col("val_loss").isNull(), "val_loss", "experiment", "rung")
    best_df = results_df.groupBy("ticker").agg(F.min(sort_key).alias("best"))
    best_keys_df = best_df.select("ticker", "best.experiment", "best.rung")
    return results_df.join(best_keys_df, best_keys_df.columns, "left_semi")


def summarize_trials(results_df: DataFrame) -> DataFrame:
    """Return the settings, last rung reached, and best epoch and loss per ticker and trial."""
    hyperparams = F.from_json(
        "settings", "lookback int, lstm_units array<int>, batch_size int"
    )
    best_result = F.min(F.struct("val_loss", "epochs")).alias("best")
    trials_df = results_df.groupBy(*RUN_KEY, hyperparams.alias("shape")).agg(
        F.max("rung").alias("rung"), best_result
    )
    return trials_df.select(*RUN_KEY, "shape.*", "rung", "best.epochs", "best.val_loss")


def _truncate_to_lookback(windows_df: DataFrame) -> DataFrame:
    lookback = F.col("lookback")
    return windows_df.withColumn("x", F.slice("x", -lookback, lookback)).drop(
        "lookback"
    )
