"""Operators for fund membership and member-versus-fund statistics.

`stock_returns` and `fund_returns` have the columns `ticker, dt, ret, next_ret`. In `fund_returns`,
`ticker` identifies the fund.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import denoised_columns
from barcast.functions.statistics import pearson, is_non_constant
from barcast.functions.times import date_ordered_window
from barcast.operators.bars import get_distinct_bar_dates, get_ticker_date_ranges
from barcast.operators.skew import (
    SHUFFLE_PARTITIONS_KEY,
    salted_join,
    join_lookup,
    estimate_sort_partitions,
)
from barcast.schemas import BAR_KEY, TICKER_KEY
from barcast.scratch import materialize

MEMBER_KEY = ("fund", "ticker")
FUND_DAY_KEY = ("fund", "dt")
MIN_BLOCKS_PER_TASK = 2


def get_fund_members(symbols: DataFrame) -> DataFrame:
    """Return the distinct non-null `fund, ticker` pairs across all listings."""
    return symbols.select(*MEMBER_KEY).dropna().distinct()


def detect_member_changes(symbols: DataFrame) -> DataFrame:
    """Return the tickers that `joined` or `left` a fund between consecutive listing snapshots."""
    snapshot_key = ["fund", "listed_on"]
    fund_window = Window.partitionBy("fund").orderBy("listed_on")
    listings = symbols.select(*snapshot_key, "ticker").dropna()
    vs_previous = F.struct(
        "listed_on", F.lag("listed_on").over(fund_window), F.lit(True)
    )
    vs_next = F.struct(F.lead("listed_on").over(fund_window), "listed_on", F.lit(False))
    # Each listing is compared twice: with the previous snapshot and with the next one.
    comparison_type = (
        "struct<listed_on: date, previous_listed_on: date, is_later: boolean>"
    )
    comparisons = F.array(
        vs_previous.cast(comparison_type), vs_next.cast(comparison_type)
    ).alias("comparisons")
    snapshots = (
        listings.select(snapshot_key).distinct().select(*snapshot_key, comparisons)
    )
    change = F.when(F.bool_and("is_later"), "joined").when(
        ~F.bool_or("is_later"), "left"
    )
    return (
        join_lookup(listings, snapshots, snapshot_key)
        .select(*MEMBER_KEY, F.inline("comparisons"))
        .groupBy(*snapshot_key, "ticker", "previous_listed_on")
        .agg(change.alias("change"))
        .dropna()
        .select(*snapshot_key, "ticker", "change", "previous_listed_on")
    )


def assign_blocks(members: DataFrame, block_members: int) -> DataFrame:
    """Hash-partition each fund's members into blocks of roughly `block_members` tickers.

    Adds the fund's block count as `blocks` and the member's block index as `block`.
    """
    block_counts = members.groupBy("fund").agg(
        F.ceil(F.count("*") / block_members).alias("blocks")
    )
    block = F.pmod(F.xxhash64("ticker"), "blocks")
    return join_lookup(members, block_counts, ["fund"]).withColumn("block", block)


def compute_common_history(members: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute the date range shared by a fund's priced members, and count the days all traded."""
    latest_start_key = F.when(
        F.col("min_dt").isNotNull(), F.struct(-F.unix_date("min_dt"), "ticker")
    )
    date_ranges = (
        join_lookup(
            members,
            get_ticker_date_ranges(get_distinct_bar_dates(loads)),
            TICKER_KEY,
            "left",
        )
        .groupBy("fund")
        .agg(
            F.count("*").alias("members"),
            F.count("min_dt").alias("priced_members"),
            F.max("min_dt").alias("common_start"),
            F.min(latest_start_key).ticker.alias("latest_starter"),
            F.min("max_dt").alias("common_end"),
        )
    )
    days_by_member_count = (
        salted_join(members, get_distinct_bar_dates(loads))
        .groupBy(*FUND_DAY_KEY)
        .agg(F.count("*").alias("priced_members"))
        .groupBy("fund", "priced_members")
        .agg(F.count("*").alias("complete_days"))
    )
    joined = date_ranges.join(days_by_member_count, ["fund", "priced_members"], "left")
    return joined.select(*date_ranges.columns, "complete_days").fillna(
        {"complete_days": 0}
    )


def compute_member_betas(
    members: DataFrame,
    stock_returns: DataFrame,
    fund_returns: DataFrame,
    min_days: int = 3,
) -> DataFrame:
    """Fit a least-squares regression of each member's return on its fund's return."""
    member_ret = F.col("ret")
    fund_ret = F.col("fund_ret")
    beta = F.when(
        is_non_constant(fund_ret),
        F.try_divide(F.covar_pop(member_ret, fund_ret), F.var_pop(fund_ret)),
    )
    regressions = (
        _join_fund_returns(members, stock_returns, fund_returns, "ret")
        .groupBy(*MEMBER_KEY)
        .agg(
            F.count("*").alias("days"),
            beta.alias("beta"),
            (F.avg(member_ret) - beta * F.avg(fund_ret)).alias("alpha"),
            pearson(member_ret, fund_ret).alias("correlation"),
        )
    )
    return regressions.filter(F.col("days") >= min_days)


def rank_leading_members(
    members: DataFrame,
    stock_returns: DataFrame,
    fund_returns: DataFrame,
    top: int = 5,
    min_days: int = 30,
) -> DataFrame:
    """Return each fund's `top` members by absolute correlation with the fund's next return."""
    correlation = pearson(F.col("ret"), F.col("fund_ret")).alias("correlation")
    rank_window = Window.partitionBy("fund").orderBy(
        F.abs("correlation").desc(), "ticker"
    )
    # Spark also applies the row_number limit before the shuffle, so this scales to any fund size.
    return (
        _join_fund_returns(members, stock_returns, fund_returns, "next_ret")
        .groupBy(*MEMBER_KEY)
        .agg(F.count("*").alias("days"), correlation)
        .filter((F.col("days") >= min_days) & F.col("correlation").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select("fund", "place", "ticker", "days", "correlation")
    )


def compute_basket_tracking(
    symbols: DataFrame, stock_returns: DataFrame, fund_returns: DataFrame
) -> DataFrame:
    """Compare each fund bar's return with the mean return of the members listed as of that day.

    Performs best when `stock_returns` is partitioned by ticker, as it is when freshly computed.
    """
    listings = symbols.select(*MEMBER_KEY, "listed_on").dropna().distinct()
    periods = materialize(_build_listing_periods(listings, fund_returns))
    # Force a sort-merge join: materialized periods compress so well that Spark would otherwise
    # broadcast millions of rows.
    members = periods.hint("merge").join(listings, ["fund", "listed_on"])
    # Drop unlisted stocks, which could skew a month. A semi join would sort the bars a second time.
    tickers = listings.select("ticker").distinct()
    returns = stock_returns.join(tickers, "ticker").select(
        *BAR_KEY, _month_index(), "ret"
    )
    baskets = (
        _join_by_month(members, returns, periods)
        .filter(F.col("dt").between(F.col("first_dt"), F.col("last_dt")))
        .groupBy(*FUND_DAY_KEY)
        .agg(F.count("ret").alias("priced"), F.avg("ret").alias("basket_ret"))
    )
    return (
        _asof_join_listings(fund_returns, periods)
        .join(baskets, list(FUND_DAY_KEY), "left")
        .select(*FUND_DAY_KEY, "listed", "priced", "fund_ret", "basket_ret")
        .fillna({"listed": 0, "priced": 0})
        .withColumn("gap", F.col("fund_ret") - F.col("basket_ret"))
        .withColumns(denoised_columns("fund_ret", "basket_ret", "gap"))
    )


def _join_fund_returns(
    members: DataFrame,
    stock_returns: DataFrame,
    fund_returns: DataFrame,
    fund_ret_col: str,
) -> DataFrame:
    """Return `fund, ticker, dt, ret, fund_ret` for the days on which both returns are non-null."""
    stocks = stock_returns.select(*BAR_KEY, "ret").dropna()
    funds = (
        fund_returns.select("ticker", "dt", fund_ret_col)
        .toDF(*FUND_DAY_KEY, "fund_ret")
        .dropna()
    )
    return salted_join(members, stocks).join(funds, list(FUND_DAY_KEY))


def _month_index() -> Column:
    """Return the month of `dt` as a sequential index across years."""
    return (12 * F.year("dt") + F.month("dt")).cast("long").alias("month")


def _build_listing_periods(listings: DataFrame, fund_returns: DataFrame) -> DataFrame:
    """Return the `listed` count and effective `first_dt, last_dt` per snapshot and `month`.

    Only months with fund bars are included. Bars are aggregated to months before any shuffle, and
    the number of snapshot-month pairs per fund is bounded by the calendar.
    """
    next_snapshot_date = F.lead("listed_on").over(
        Window.partitionBy("fund").orderBy("listed_on")
    )
    snapshots = listings.groupBy("fund", "listed_on").agg(F.count("*").alias("listed"))
    months = fund_returns.groupBy(F.col("ticker").alias("fund"), _month_index()).agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    overlap = {
        "first_dt": F.greatest("first_dt", "listed_on"),
        "last_dt": F.least("last_dt", F.col("next_issue") - 1),
    }
    return (
        snapshots.withColumn("next_issue", next_snapshot_date)
        .join(months, "fund")
        .withColumns(overlap)
        .filter(F.col("first_dt") <= F.col("last_dt"))
        .drop("next_issue")
    )


def _join_by_month(
    members: DataFrame, returns: DataFrame, periods: DataFrame
) -> DataFrame:
    """Join on `ticker, month`, using as few partitions per month as keeps the load balanced.

    This co-locates a fund's members, so partial aggregation by fund and day reduces the next
    shuffle. Every month is split into as many ticker blocks as the largest month needs, and blocks
    are assigned round-robin, which also mitigates skew from huge funds and widely held stocks.
    """
    member_days = F.col("listed") * (F.datediff("last_dt", "first_dt") + 1)
    monthly_counts = periods.groupBy("month").agg(F.sum(member_days).alias("days"))
    max_month_rows, total_rows = (
        monthly_counts.agg(F.max("days"), F.sum("days")).fillna(1).first()
    )
    num_partitions = max(
        int(periods.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
        estimate_sort_partitions(total_rows),
    )
    num_blocks = math.ceil(
        MIN_BLOCKS_PER_TASK * num_partitions * max_month_rows / total_rows
    )
    partition_id = F.pmod(
        F.col("month") * num_blocks + F.pmod(F.xxhash64("ticker"), num_blocks),
        num_partitions,
    ).cast("int")

    def repartition_by_task(df: DataFrame) -> DataFrame:
        return df.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )

    # Including `task` in the join keys avoids an additional shuffle.
    return repartition_by_task(members).join(
        repartition_by_task(returns), ["ticker", "month", "task"]
    )


def _asof_join_listings(fund_returns: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join fund bars to snapshots by unioning them and forward-filling the latest one."""
    bars = fund_returns.select("ticker", "dt", "ret").toDF(*FUND_DAY_KEY, "fund_ret")
    snapshot = F.struct("listed_on", "listed").alias("issue")
    timeline = bars.unionByName(
        periods.select("fund", F.col("listed_on").alias("dt"), snapshot),
        allowMissingColumns=True,
    )
    return (
        timeline.withColumn(
            "in_force", F.max("issue").over(date_ordered_window(["fund"]))
        )
        .filter(F.col("issue").isNull())
        .select(*bars.columns, "in_force.*")
    )
