"""Jobs that analyse stock-to-fund and stock-to-stock relationships for feature selection."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import correlations, factors, funds, neighbours
from barcast.operators.bars import clean_loads
from barcast.plans.common import (
    load_fund_returns,
    load_fund_members,
    load_stock_returns,
)
from barcast.sources.inputs import read_input


def common_history_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's latest-starting member, whose first date is when a full panel can begin."""
    raw_bars = read_input(spark, data_dir, "component_bars")
    return funds.compute_common_history(load_fund_members(spark, data_dir), raw_bars)


def member_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stocks added to or removed from each fund between membership snapshots."""
    return funds.detect_member_changes(read_input(spark, data_dir, "symbols"))


def member_fund_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each member's daily return on its fund's daily return."""
    returns = load_stock_returns(spark, data_dir), load_fund_returns(spark, data_dir)
    return funds.compute_member_betas(load_fund_members(spark, data_dir), *returns)


def leading_members(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank the members whose daily return best predicts their fund's next-day return."""
    returns = load_stock_returns(spark, data_dir), load_fund_returns(spark, data_dir)
    return funds.rank_leading_members(load_fund_members(spark, data_dir), *returns, top)


def fund_basket_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's daily return with the mean return of its point-in-time members."""
    returns = load_stock_returns(spark, data_dir), load_fund_returns(spark, data_dir)
    return funds.compute_basket_tracking(
        read_input(spark, data_dir, "symbols"), *returns
    )


def member_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the returns of stocks in the same fund, to find redundant panel features."""
    returns = load_stock_returns(spark, data_dir)
    return correlations.member_correlations(load_fund_members(spark, data_dir), returns)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into connected components, linking pairs with strongly correlated returns."""
    tickers = (
        clean_loads(read_input(spark, data_dir, "component_bars"))
        .select("ticker")
        .distinct()
    )
    returns = load_stock_returns(spark, data_dir)
    return correlations.cluster_by_correlation(
        tickers, load_fund_members(spark, data_dir), returns
    )


def panel_principal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component of each fund's member returns."""
    return factors.compute_principal_factor(
        load_fund_members(spark, data_dir), load_stock_returns(spark, data_dir)
    )


def similar_tickers_approx(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each stock's approximate nearest neighbours by return similarity across all stocks."""
    return neighbours.find_nearest_neighbours(
        load_stock_returns(spark, data_dir), count
    )
