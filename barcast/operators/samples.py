"""Build labelled model inputs from time series and split them chronologically.

A sample is a row whose `x` column is an array of time steps, oldest first. Each step is an array of
float32 features. Missing values are preserved as nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import finite_or_null
from barcast.functions.times import date_ordered_window, full_series_window
from barcast.schemas import BAR_KEY, TICKER_KEY

# The fraction of a series used for training, and the fraction of that held out for validation.
TRAIN_FRACTION = 0.67
VALIDATION_FRACTION = 0.1


def to_sequences(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add `x`, a single-step sequence containing the given feature columns."""
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in feature_cols]
    return df.withColumn("x", F.array(F.array(*quoted_cols).cast("array<float>")))


def build_lookback_windows(
    sequences: DataFrame, steps: int | Sequence[int], keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Build sliding windows of `steps` consecutive single-step sequences within each series.

    A series of N rows yields N - steps + 1 windows, each keyed by its last row. Multiple window
    lengths share one sort. Adds `lookback`, `start_dt`, `series_rows` (N) and `row_index`, the
    window's zero-based index within its series.
    """
    lookbacks = sorted({steps} if isinstance(steps, int) else set(steps))
    if not lookbacks or lookbacks[0] < 1:
        raise ValueError("A window needs at least one step")
    window = date_ordered_window(keys)

    def window_start(length: int) -> Column:
        start_dt = F.lag("dt", length - 1).over(window)
        return F.struct(F.lit(length).alias("lookback"), start_dt.alias("start_dt"))

    windowed = sequences.withColumns(
        {
            "x": F.collect_list(F.col("x")[0]).over(
                window.rowsBetween(1 - lookbacks[-1], 0)
            ),
            "series_rows": F.count("*").over(full_series_window(keys)),
            "_rows_so_far": F.row_number().over(window).cast("long"),
            "_starts": F.array(*map(window_start, lookbacks)),
        }
    )
    lookback = F.col("lookback")
    return (
        windowed.select("*", F.inline("_starts"))
        .withColumn("row_index", F.col("_rows_so_far") - lookback)
        .filter(F.col("row_index") >= 0)
        .withColumn("x", F.slice("x", -lookback, lookback))
        .drop("_rows_so_far", "_starts")
    )


def align_labels(
    samples: DataFrame, labels: DataFrame, join_keys: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Add `label`, the `ret` in `labels` on each sample's last date. Drop unmatched samples."""
    return samples.join(
        labels.select(*join_keys, F.col("ret").alias("label")), list(join_keys)
    )


def filter_complete_samples(samples: DataFrame) -> DataFrame:
    """Keep the samples whose features and label are all non-null and finite."""
    non_finite_values = F.lit([float("nan"), float("inf"), float("-inf")]).cast(
        "array<float>"
    )
    # A null feature makes `arrays_overlap` return null, so the filter drops those samples too.
    has_non_finite = F.arrays_overlap(F.flatten("x"), non_finite_values)
    return samples.filter(~has_non_finite & finite_or_null(F.col("label")).isNotNull())


def chronological_split(
    windows: DataFrame, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `split`: `train` for the first floor(N * fraction) windows of a series, then `test`.

    N is the row count before windowing, so longer lookbacks shrink the test set rather than the
    training set. Also adds `train_windows`, the number of non-test windows in the series.
    """
    total_windows = F.col("series_rows") - F.col("lookback") + 1
    train_windows = F.least(
        total_windows, F.floor(F.col("series_rows") * float(fraction))
    )
    split = F.when(F.col("row_index") < train_windows, "train").otherwise("test")
    return windows.withColumns({"train_windows": train_windows, "split": split})


def split_validation_tail(
    samples: DataFrame, fraction: float | Column = VALIDATION_FRACTION
) -> DataFrame:
    """Relabel the last training windows of each series as `validation`.

    Of m training windows, the first floor(m * (1 - fraction)) remain `train`.
    """
    is_holdout = F.col("row_index") >= F.floor(
        F.col("train_windows") * (1.0 - fraction)
    )
    split = F.when((F.col("split") == "train") & is_holdout, "validation").otherwise(
        F.col("split")
    )
    return samples.withColumn("split", split)
