"""Jobs that prepare model inputs: panels, lookback windows and splits."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import panels, samples
from barcast.operators.bars import get_distinct_bar_dates
from barcast.operators.reshape import pivot_names, pivot_wide, wide_cells
from barcast.operators.series import filter_date_range
from barcast.plans import common
from barcast.schemas import BAR_KEY
from barcast.scratch import materialize
from barcast.sources.inputs import read_input
from barcast.sources.tables import Warehouse


def return_panel(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = common.HISTORY_CUTOFF
) -> DataFrame:
    """Collect the returns of each fund's long-history members into one row per fund and date."""
    features = common.load_panel_features(spark, data_dir, cutoff)
    returns = filter_date_range(
        common.load_stock_returns(spark, data_dir), after=cutoff
    )
    panel_df = panels.build_return_panels(features, returns).join(features, "fund")
    return panel_df.select("fund", "dt", "tickers", "rets")


def wide_fund_panel(
    spark: SparkSession,
    data_dir: str,
    fund: str,
    cutoff: datetime.date = common.HISTORY_CUTOFF,
) -> DataFrame:
    """Return one fund's `return_panel` in wide format, with one column per ticker."""
    features = common.load_panel_features(spark, data_dir, cutoff).filter(
        F.col("fund") == fund
    )
    tickers = pivot_names(
        features.select(F.explode("tickers").alias("ticker")), "ticker"
    )
    return pivot_wide(
        filter_date_range(common.load_stock_returns(spark, data_dir), after=cutoff),
        tickers,
    )


def ticker_column_panels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the funds' `inputs` and `labels` pivoted by ticker, and return them in long format."""
    date_range = common.STUDY_AFTER, common.STUDY_BEFORE
    tickers = pivot_names(
        filter_date_range(read_input(spark, data_dir, "fund_bars"), *date_range),
        "ticker",
    )
    returns = materialize(
        filter_date_range(common.load_fund_returns(spark, data_dir), *date_range)
    )
    value_columns = {"inputs": "ret", "labels": "next_ret"}
    tables = {
        name: pivot_wide(returns, tickers, value=column)
        for name, column in value_columns.items()
    }
    inputs, labels = (
        wide_cells(wide_df, tickers).select(F.lit(name).alias("panel"), "*")
        for name, wide_df in zip(
            tables, Warehouse(spark, out_dir).replace_tables(tables)
        )
    )
    return inputs.unionByName(labels)


def lookback_samples(
    spark: SparkSession, data_dir: str, lookback: int = 5
) -> DataFrame:
    """Build sliding windows of each stock's returns, labelled with the next-day return."""
    series = common.build_study_series(common.load_stock_returns(spark, data_dir))
    windows = samples.build_lookback_windows(
        samples.to_sequences(series, ["ret"]), lookback
    )
    return windows.select(
        *BAR_KEY, "start_dt", "series_rows", "x", F.col("label").cast("float")
    )


def panel_sequences(
    spark: SparkSession,
    data_dir: str,
    lookback: int = 2,
    cutoff: datetime.date = common.HISTORY_CUTOFF,
) -> DataFrame:
    """Build multivariate sequences from member returns, labelled with the fund's next return."""
    windows = panels.build_panel_windows(
        common.load_panel_features(spark, data_dir, cutoff),
        filter_date_range(common.load_stock_returns(spark, data_dir), after=cutoff),
        filter_date_range(common.load_fund_returns(spark, data_dir), after=cutoff),
        lookback,
    )
    return windows.select("fund", "dt", "start_dt", "x", F.col("label").cast("float"))


def chronological_split(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Assign each stock's windows to the training, validation or test split, for each lookback."""
    bar_dates = get_distinct_bar_dates(read_input(spark, data_dir, "component_bars"))
    study_dates = filter_date_range(bar_dates, common.STUDY_AFTER, common.STUDY_BEFORE)
    windows = samples.build_lookback_windows(
        samples.to_sequences(study_dates, []), lookbacks
    )
    split_df = samples.split_validation_tail(samples.chronological_split(windows))
    return split_df.select("ticker", "lookback", "dt", "row_index", "split")
