"""Jobs that inspect and reshape the loaded bars."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import bars, returns, trading_calendar
from barcast.plans.common import UPDATE_CUTOFF
from barcast.sources.inputs import read_input, read_inputs
from barcast.sources.tables import Warehouse


def first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date, end date and length of each stock's price history."""
    return bars.get_ticker_date_ranges(read_input(spark, data_dir, "component_bars"))


def bar_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each stock bar, so that backtests can use point-in-time prices."""
    history = bars.build_revision_history(read_input(spark, data_dir, "component_bars"))
    return Warehouse(spark, out_dir).replace_table(history, "bar_history")


def bars_as_known(
    spark: SparkSession, data_dir: str, moment: datetime.datetime = UPDATE_CUTOFF
) -> DataFrame:
    """Return the stock bars as of `moment`, excluding later loads and corrections."""
    raw_bars = read_input(spark, data_dir, "component_bars").filter(
        F.col("loaded_at") <= moment
    )
    return bars.get_bars_as_of(bars.build_revision_history(raw_bars), moment)


def bar_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the stock and fund bars that would break or distort returns, by data quality rule."""

    def find_violations(source: str) -> DataFrame:
        raw_bars = read_input(spark, data_dir, f"{source}_bars")
        return bars.find_quality_violations(raw_bars).select(
            F.lit(source).alias("source"), "*"
        )

    report = find_violations("component").unionByName(find_violations("fund"))
    return Warehouse(spark, out_dir).replace_table(report, "bar_findings")


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile symbol lists, downloads and bars to find missing, unlisted or stale tickers."""
    inputs = read_inputs(spark, data_dir, "symbols", "quote_lines", "component_bars")
    return bars.symbol_coverage(*inputs)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stock's history, which returns and lookback windows silently span."""
    return trading_calendar.find_calendar_gaps(
        read_input(spark, data_dir, "component_bars")
    )


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every stock to the shared trading calendar, forward-filling missing closes."""
    return trading_calendar.forward_fill(read_input(spark, data_dir, "component_bars"))


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a split or dividend distorts a stock's close-based return."""
    raw_bars = read_input(spark, data_dir, "component_bars")
    return returns.detect_adjustment_events(bars.get_latest_bars(raw_bars))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily stock bars to monthly bars and returns."""
    return bars.aggregate_monthly_bars(
        bars.get_latest_bars(read_input(spark, data_dir, "component_bars"))
    )
