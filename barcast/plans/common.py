"""Default study dates and input loaders shared across jobs."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import panels
from barcast.operators.funds import get_fund_members
from barcast.operators.returns import compute_current_returns
from barcast.operators.runs import clean_runs
from barcast.operators.series import filter_date_range
from barcast.scratch import materialize
from barcast.sources.inputs import read_input

# Exclusive bounds of the study period, and the latest start date that counts as a long history.
STUDY_AFTER = datetime.date(1998, 12, 22)
STUDY_BEFORE = datetime.date(2017, 2, 28)
HISTORY_CUTOFF = datetime.date(2003, 1, 1)

# Incremental jobs treat rows that arrived before this timestamp as the initial load.
UPDATE_CUTOFF = datetime.datetime(2017, 3, 1, tzinfo=datetime.UTC)


def load_stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `ticker, dt, ret, next_ret` for all stocks."""
    return compute_current_returns(read_input(spark, data_dir, "component_bars"))


def load_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `ticker, dt, ret, next_ret` for all funds."""
    return compute_current_returns(read_input(spark, data_dir, "fund_bars"))


def load_stock_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `ticker, dt, ret` for all stocks, where `ret` is the next-day return."""
    return (
        load_stock_returns(spark, data_dir)
        .drop("ret")
        .withColumnRenamed("next_ret", "ret")
    )


def load_fund_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all `fund, ticker` pairs from the symbol lists."""
    return get_fund_members(read_input(spark, data_dir, "symbols"))


def load_panel_features(
    spark: SparkSession, data_dir: str, cutoff: datetime.date
) -> DataFrame:
    """Load `fund, tickers`, listing each fund's members that had traded by `cutoff`."""
    loads = read_input(spark, data_dir, "component_bars")
    return materialize(
        panels.select_panel_features(load_fund_members(spark, data_dir), loads, cutoff)
    )


def load_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored predictions, deduplicated and with `prediction` cast to double."""
    return clean_runs(read_input(spark, data_dir, "stored_predictions"))


def build_study_series(
    returns: DataFrame,
    after: datetime.date | None = STUDY_AFTER,
    before: datetime.date | None = STUDY_BEFORE,
) -> DataFrame:
    """Return `ticker, dt, ret, label` for the study period. Returns may use closes outside it."""
    return filter_date_range(returns, after, before).withColumnRenamed(
        "next_ret", "label"
    )
