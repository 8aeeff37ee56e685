"""SQL reference implementation of the windows that a training job should produce."""

import pandas as pd
import pyarrow as pa

from tests.comparing import run_query, assert_same_rows


def expected_windows(
    connection, lookback: int, validation_fraction: float = 0, source: str = "fund"
) -> pd.DataFrame:
    """Return one row per window with its dates, split and label `ret`.

    `whole` flags windows with no missing inputs, and `fitted` flags those used for training.
    """
    query = f"""
        SELECT ticker, min(dt) OVER w AS start_dt, dt,
               CASE WHEN place - {lookback} < floor(m * (1 - {validation_fraction})) THEN 'train'
                    WHEN place - {lookback} < m THEN 'validation' ELSE 'test' END AS split,
               next_ret AS ret, list(input) OVER w AS x, count(input) OVER w = {lookback} AS whole
        FROM (SELECT *, ret AS input,
                     least(series_rows - {lookback} + 1, floor(series_rows * 0.67)) AS m
              FROM study_rows WHERE source = '{source}')
        WINDOW w AS (PARTITION BY ticker ORDER BY dt ROWS {lookback - 1} PRECEDING)
        QUALIFY place >= {lookback}
        ORDER BY ticker, dt
    """
    windows = run_query(connection, query).to_pandas()
    usable = windows.whole & windows.ret.notna()
    return windows.assign(usable=usable, fitted=usable & (windows.split == "train"))


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    tables = [
        pa.Table.from_pandas(pdf, preserve_index=False) for pdf in (actual, expected)
    ]
    assert_same_rows(*tables)


def check_and_compute_relative_error(
    actual: pd.DataFrame, windows: pd.DataFrame, pooled: bool = False
) -> float:
    """Validate rows and prediction coverage, then return the relative training error.

    The result is the squared error divided by that of a baseline that always predicts 0.
    """
    actual = actual.sort_values(["ticker", "dt"], ignore_index=True)
    assert_frames_equal(
        actual.drop(columns="prediction"), windows[actual.columns.drop("prediction")]
    )
    has_model = pooled or windows.groupby("ticker").fitted.transform("any")
    assert actual.prediction.notna().equals(windows.whole & has_model)
    train_rows = actual[windows.fitted]
    return ((train_rows.prediction - train_rows.ret) ** 2).sum() / (
        train_rows.ret**2
    ).sum()
