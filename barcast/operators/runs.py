"""Operators on runs: one experiment's dated predictions for one ticker, with the actual `ret`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import finite_columns
from barcast.functions.times import date_ordered_window
from barcast.functions.trading import signal_to_position
from barcast.operators.ranking import with_row_position
from barcast.operators.skew import estimate_sort_partitions
from barcast.schemas import RUN_KEY

_MAX_CURVES = 5


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate stored predictions and replace non-finite values with null.

    Rows with the same run and date are assumed to be exact duplicates.
    """
    # Keying on the string column leaves only fixed-width values, which allows hash aggregation.
    keys = [name for name in (*RUN_KEY, "dt", "split") if name in predictions.columns]
    return predictions.withColumns(finite_columns("ret", "prediction")).dropDuplicates(
        keys
    )


def clean_runs(predictions: DataFrame) -> DataFrame:
    """Apply `deduplicate_predictions` and cast `prediction` to double for later calculations."""
    return deduplicate_predictions(predictions).withColumn(
        "prediction", F.col("prediction").cast("double")
    )


def fill_null_splits(runs: DataFrame) -> DataFrame:
    """Replace null splits with `unknown`, for reports that group by split."""
    return runs.fillna({"split": "unknown"})


def filter_by_splits(runs: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Keep the rows in the given splits, or all rows if `splits` is empty."""
    return runs.filter(F.col("split").isin(list(splits))) if splits else runs


def filter_scored_pairs(runs: DataFrame, split: str | None = None) -> DataFrame:
    """Keep the rows with a non-null `ret` and `prediction`, optionally for a single split."""
    pairs = runs.filter(F.col("ret").isNotNull() & F.col("prediction").isNotNull())
    return pairs if split is None else pairs.filter(F.col("split") == split)


def with_trade_position(
    runs: DataFrame, signal_lag: int = 1, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Add `stance`, the trading position implied by the prediction `signal_lag` rows earlier."""
    if not signal_lag:
        return runs.withColumn("stance", signal_to_position(F.col("prediction")))
    signals = runs.withColumn(
        "_signal", F.lag("prediction", signal_lag).over(date_ordered_window(keys))
    )
    return signals.withColumn("stance", signal_to_position(F.col("_signal"))).drop(
        "_signal"
    )


def repartition_for_chart(runs: DataFrame, row_count: int) -> DataFrame:
    """Repartition by run, sizing partitions for the chart output of about `row_count` input rows.

    Each row expands to one point per curve, and each task sorts its points for the partitioned
    write. Adaptive query execution only sees the input rows, and would create partitions too large
    to sort in memory.
    """
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    return runs.repartition(
        max(parallelism, estimate_sort_partitions(row_count * _MAX_CURVES)), *RUN_KEY
    )


def with_sequence_number(predictions: DataFrame) -> DataFrame:
    """Add `seq`, a zero-based row number per experiment, ordered by ticker, `row_index` and date.

    A single experiment can make up most of the table, so its sort is distributed across tasks.
    """
    df = predictions.select(*RUN_KEY, "dt", "row_index", "ret", "prediction")
    numbered = with_row_position(df, ["experiment"], ["ticker", "row_index", "dt"])
    seq = F.col("position").alias("seq")
    return numbered.select(*RUN_KEY, "dt", seq, "row_index", "ret", "prediction")
