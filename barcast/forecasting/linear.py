"""Linear regression on lagged returns, used as a baseline for the LSTM forecasts."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.times import date_ordered_window, full_series_window
from barcast.operators.samples import chronological_split
from barcast.schemas import TICKER_KEY

RIDGE = 1e-6
_FIT_SCHEMA = (
    "intercept double, slopes array<double>, train_mse double, test_mse double"
)


def fit_linear_baseline(
    series: DataFrame, lookback: int = 5, ridge: float = RIDGE, min_rows: int = 30
) -> DataFrame:
    """Fit and evaluate a ridge regression per ticker with at least `min_rows` training windows.

    `series` has columns `ticker, dt, ret, label`, and `slopes` is ordered oldest return first. Spark
    aggregates the Gram matrices, so only a few dozen numbers per ticker are sent to Python.
    """
    windows, feature_cols = _build_window_columns(series, lookback)
    terms = [F.lit(1.0), *map(F.col, feature_cols), F.col("label")]
    size = len(terms)
    product_sums = F.array(
        *[F.sum(a * b) for a, b in combinations_with_replacement(terms, 2)]
    )

    def get_split_sums(split: str) -> Column:
        zeros = F.array_repeat(F.lit(0.0), size * (size + 1) // 2)
        return F.coalesce(F.max(F.when(F.col("split") == split, F.col("sums"))), zeros)

    @F.pandas_udf(_FIT_SCHEMA)
    def solve(train: pd.Series, test: pd.Series) -> pd.DataFrame:
        return _solve_ridge(
            _to_symmetric_matrices(train, size),
            _to_symmetric_matrices(test, size),
            ridge,
        )

    # The first element is sum(1 * 1), which is the row count.
    row_counts = {
        f"{split}_rows": F.col(split)[0].cast("long") for split in ("train", "test")
    }
    return (
        windows.groupBy("ticker", "split")
        .agg(product_sums.alias("sums"))
        .groupBy("ticker")
        .agg(
            get_split_sums("train").alias("train"), get_split_sums("test").alias("test")
        )
        .withColumns(row_counts)
        .where(F.col("train_rows") >= min_rows)
        .withColumn("fit", solve("train", "test"))
        .select("ticker", *row_counts, "fit.*")
    )


def _build_window_columns(
    series: DataFrame, lookback: int
) -> tuple[DataFrame, list[str]]:
    """Return the complete windows with their lag columns and `split`, plus the lag column names."""
    window = date_ordered_window(TICKER_KEY)
    lag_cols = {
        f"lag{k}": F.lag("ret", k).over(window) for k in reversed(range(lookback))
    }
    position_cols = {
        "lookback": F.lit(lookback),
        "series_rows": F.count("*").over(full_series_window(TICKER_KEY)),
        "row_index": F.row_number().over(window) - lookback,
    }
    split_df = chronological_split(series.withColumns(lag_cols | position_cols))
    return split_df.dropna(subset=[*lag_cols, "label"]), list(lag_cols)


def _to_symmetric_matrices(upper_triangles: pd.Series, size: int) -> np.ndarray:
    rows, columns = np.triu_indices(size)
    matrices = np.empty((len(upper_triangles), size, size))
    matrices[:, rows, columns] = matrices[:, columns, rows] = np.stack(upper_triangles)
    return matrices


def _solve_ridge(
    train_gram: np.ndarray, test_gram: np.ndarray, ridge: float
) -> pd.DataFrame:
    """Fit all tickers at once from their Gram matrices of (1, returns..., label)."""
    penalty = np.diag([0.0] + [ridge] * (train_gram.shape[1] - 2))
    coefficients = np.linalg.solve(
        train_gram[:, :-1, :-1] + penalty, train_gram[:, :-1, -1:]
    )[..., 0]
    residual_weights = np.column_stack([coefficients, np.full(len(coefficients), -1.0)])

    def mean_squared_error(gram: np.ndarray) -> np.ndarray:
        sum_squared_errors = np.einsum(
            "ti,tij,tj->t", residual_weights, gram, residual_weights
        ).clip(0)
        return sum_squared_errors / np.where(gram[:, 0, 0] > 0, gram[:, 0, 0], np.nan)

    return pd.DataFrame(
        {
            "intercept": coefficients[:, 0],
            "slopes": list(coefficients[:, 1:]),
            "train_mse": mean_squared_error(train_gram),
            "test_mse": mean_squared_error(test_gram),
        }
    )
