"""Portfolio strategies that combine runs across tickers or across experiments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import denoised_columns
from barcast.functions.statistics import squared_error
from barcast.functions.times import cumulative_window
from barcast.functions.trading import rule_profits
from barcast.operators.ranking import with_row_position
from barcast.operators.runs import filter_scored_pairs, with_trade_position
from barcast.operators.skew import transform_by_group_size, find_large_groups
from barcast.schemas import CROSS_SECTION_KEY, RUN_KEY

QUINTILES = 5
MIN_PRIOR_PAIRS = 20


def compute_equal_weight_curve(runs: DataFrame) -> DataFrame:
    """Compute daily and cumulative equal-weighted profit and return per experiment.

    The cumulative window has one row per day, so its cost does not depend on the ticker count.
    """
    daily_means = (
        with_trade_position(runs)
        .dropna(subset="ret")
        .groupBy(*CROSS_SECTION_KEY)
        .agg(
            F.count("*").alias("tickers"),
            F.avg(rule_profits()["follow"]).alias("profit"),
            F.avg("ret").alias("hold_ret"),
        )
    )
    window = cumulative_window(["experiment"])
    return daily_means.withColumns(
        {
            "cum_profit": F.sum("profit").over(window),
            "cum_hold": F.sum("hold_ret").over(window),
        }
    ).withColumns(denoised_columns("profit", "hold_ret", "cum_profit", "cum_hold"))


def long_short_curve(
    runs: DataFrame, crowded_days: DataFrame | None = None
) -> DataFrame:
    """Backtest going long the top prediction quintile and short the bottom, per experiment and day.

    `crowded_days` holds the skewed `experiment, dt` keys, with too many tickers to sort in one
    task. It is computed from `runs` by default; pass it in if a cheaper source is available.
    """

    def compute_side_returns(df: DataFrame, is_large: bool) -> DataFrame:
        position = F.col("position")
        num_tickers = F.col("group_rows")
        side_size = F.col("side_size")
        return (
            with_row_position(df, CROSS_SECTION_KEY, ["prediction", "ticker"], is_large)
            .filter(num_tickers >= 2)
            .withColumn(
                "side_size", F.greatest(F.lit(1), F.floor(num_tickers / QUINTILES))
            )
            .groupBy(*CROSS_SECTION_KEY, "side_size")
            .agg(
                F.avg(F.when(position >= num_tickers - side_size, F.col("ret"))).alias(
                    "long_ret"
                ),
                F.avg(F.when(position < side_size, F.col("ret"))).alias("short_ret"),
            )
        )

    pairs = filter_scored_pairs(runs).select(*RUN_KEY, "dt", "ret", "prediction")
    if crowded_days is None:
        crowded_days = find_large_groups(pairs, CROSS_SECTION_KEY)
    cum_profit = F.sum(F.col("long_ret") - F.col("short_ret")).over(
        cumulative_window(["experiment"])
    )
    return (
        transform_by_group_size(pairs, crowded_days, compute_side_returns)
        .withColumn("cum_profit", cum_profit)
        .withColumns(denoised_columns("long_ret", "short_ret", "cum_profit"))
    )


def select_experiments_walk_forward(
    runs: DataFrame, min_pairs: int = MIN_PRIOR_PAIRS
) -> DataFrame:
    """Return the experiment with the lowest prior-year MSE, and its profit, per ticker and year.

    A candidate needs at least `min_pairs` scored rows in the prior year. Ties are broken by
    experiment name, ascending.
    """
    yearly_metrics = (
        with_trade_position(runs)
        .groupBy(*RUN_KEY, F.year("dt").alias("year"))
        .agg(
            F.when(F.count(squared_error()) >= min_pairs, F.avg(squared_error())).alias(
                "mse"
            ),
            F.sum(rule_profits()["follow"]).alias("profit"),
        )
    )
    prior_year_window = (
        Window.partitionBy(*RUN_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        yearly_metrics.withColumn("prior_mse", F.max("mse").over(prior_year_window))
        .dropna(subset="prior_mse")
        .groupBy("ticker", "year")
        .agg(
            F.count("*").alias("candidates"),
            F.min(F.struct("prior_mse", "experiment", "profit")).alias("best"),
        )
        .select(
            "ticker",
            "year",
            "candidates",
            "best.experiment",
            "best.prior_mse",
            "best.profit",
        )
        .withColumns(denoised_columns("prior_mse", "profit"))
    )
