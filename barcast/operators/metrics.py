"""Forecast evaluation metrics. All operators expect cleaned runs as input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import denoised_columns, round_significant
from barcast.functions.statistics import pearson, squared_error, is_non_constant
from barcast.functions.times import date_ordered_window, full_series_window
from barcast.operators.ranking import with_row_position, with_mean_rank
from barcast.operators.runs import fill_null_splits, filter_scored_pairs
from barcast.operators.skew import transform_by_group_size, find_large_groups
from barcast.schemas import CROSS_SECTION_KEY, RUN_KEY

# Density grid bins per unit of return and of prediction, and the index of the outermost bins.
RET_BINS_PER_UNIT = 200
PREDICTION_BINS_PER_UNIT = 1000
EDGE_BIN = 50


def compute_forecast_metrics(
    runs: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute mean squared error and rounded accuracy per run and split.

    `rounded_accuracy` compares `ret` with the prediction rounded to the nearest integer. It matches
    what training tools report as accuracy for a regression, and is not directional accuracy.
    """
    grouped = fill_null_splits(runs).groupBy(*keys, "split")
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count(squared_error()).alias("pairs"),
        F.avg(squared_error()).alias("mse"),
        F.avg((F.col("ret") == F.rint("prediction")).cast("double")).alias(
            "rounded_accuracy"
        ),
    )


def build_leaderboard(runs: DataFrame) -> DataFrame:
    """Rank experiments by test MSE, and count the tickers on which each is best or tied for best."""
    # Sum each run in date order so that identical runs get bit-identical errors and tie.
    per_run = (
        filter_scored_pairs(runs, "test")
        .repartition(*RUN_KEY)
        .sortWithinPartitions(*RUN_KEY, "dt")
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("pairs"), F.sum(squared_error()).alias("error"))
    )
    run_mse = F.col("error") / F.col("pairs")
    min_mse = F.min(run_mse).over(Window.partitionBy("ticker"))
    totals = (
        per_run.withColumn("won", run_mse == min_mse)
        .groupBy("experiment")
        .agg(
            F.count("*").alias("tickers"),
            F.sum("pairs").alias("pairs"),
            (F.sum("error") / F.sum("pairs")).alias("mse"),
            F.count_if("won").alias("wins"),
        )
    )
    # The unpartitioned window is safe because there is only one row per experiment.
    return totals.withColumn(
        "place", F.rank().over(Window.orderBy(round_significant(F.col("mse"))))
    )


def compute_baseline_skill(runs: DataFrame) -> DataFrame:
    """Compare each run's test MSE with the zero, previous-return and training-mean baselines."""
    training_ret = F.when(F.col("split") == "train", F.col("ret"))
    baselines = runs.withColumns(
        {
            "previous": F.lag("ret").over(date_ordered_window(RUN_KEY)),
            "training_mean": F.avg(training_ret).over(full_series_window(RUN_KEY)),
        }
    )
    errors = (
        filter_scored_pairs(baselines, "test")
        .dropna(subset="previous")
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("pairs"),
            F.avg(squared_error()).alias("model_mse"),
            F.avg(squared_error(F.lit(0.0))).alias("zero_mse"),
            F.avg(squared_error(F.col("previous"))).alias("previous_mse"),
            F.avg(squared_error(F.col("training_mean"))).alias("mean_mse"),
        )
    )
    return errors.withColumn("skill", 1 - F.try_divide("model_mse", "zero_mse"))


def compute_direction_hit_rates(runs: DataFrame) -> DataFrame:
    """Compute the up/down confusion matrix and hit rate per experiment and split.

    Zero counts as down.
    """
    predicted_up = F.col("prediction") > 0
    actual_up = F.col("ret") > 0
    pair_count = F.count("*")
    return (
        fill_null_splits(filter_scored_pairs(runs))
        .groupBy("experiment", "split")
        .agg(
            F.count_if(predicted_up & actual_up).alias("true_up"),
            F.count_if(predicted_up & ~actual_up).alias("false_up"),
            F.count_if(~predicted_up & actual_up).alias("false_down"),
            F.count_if(~predicted_up & ~actual_up).alias("true_down"),
            (F.count_if(predicted_up == actual_up) / pair_count).alias("hit_rate"),
            (
                F.greatest(F.count_if(actual_up), F.count_if(~actual_up)) / pair_count
            ).alias("majority_rate"),
        )
    )


def build_density_grid(runs: DataFrame) -> DataFrame:
    """Build a 2D histogram of return and prediction per experiment, clamping to the edge bins."""

    def to_bin(scaled: Column) -> Column:
        return F.floor(
            F.greatest(F.lit(-EDGE_BIN), F.least(F.lit(EDGE_BIN), scaled))
        ).cast("int")

    ret_bin = to_bin(F.col("ret") * RET_BINS_PER_UNIT).alias("ret_bin")
    prediction_bin = to_bin(F.col("prediction") * PREDICTION_BINS_PER_UNIT).alias(
        "prediction_bin"
    )
    grouped = filter_scored_pairs(runs).groupBy("experiment", ret_bin, prediction_bin)
    return grouped.agg(F.count("*").alias("pairs"))


def compute_prediction_deciles(runs: DataFrame) -> DataFrame:
    """Compute exact prediction deciles per experiment, with the mean return of each.

    One experiment can make up most of the table, so its sort is distributed across tasks.
    """
    pairs = filter_scored_pairs(runs).select(*RUN_KEY, "dt", "ret", "prediction")
    ranked = with_row_position(pairs, ["experiment"], ["prediction", "ticker", "dt"])
    decile = (F.expr("10 * position DIV group_rows") + 1).cast("int").alias("decile")
    aggregations = {
        "min_prediction": F.min("prediction"),
        "max_prediction": F.max("prediction"),
        "mean_prediction": F.avg("prediction"),
        "mean_ret": F.avg("ret"),
    }
    return (
        ranked.groupBy("experiment", decile)
        .agg(
            F.count("*").alias("pairs"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .withColumns(denoised_columns(*aggregations))
    )


def paired_error_test(runs: DataFrame) -> DataFrame:
    """Compute the paired t statistic of squared errors per ticker and pair of experiments.

    Only shared test days are used. Pairs are generated within each ticker and day, which has one
    row per experiment, and are partially aggregated before the shuffle.
    """
    entry = F.struct("experiment", squared_error().alias("error"))
    by_ticker_day = filter_scored_pairs(runs, "test").groupBy("ticker", "dt")
    entries = by_ticker_day.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    remaining_entries = F.slice("entries", F.col("place") + 2, F.size("entries"))
    exploded = entries.select(
        "ticker", "entries", F.posexplode("entries").alias("place", "a")
    )
    pairs = exploded.select("ticker", "a", F.explode(remaining_entries).alias("b"))
    difference = F.col("a.error") - F.col("b.error")
    standard_error = F.stddev_samp(difference) / F.sqrt(F.count("*"))
    t_stat = F.when(
        is_non_constant(difference), F.try_divide(F.avg(difference), standard_error)
    )
    return (
        pairs.groupBy(
            "ticker",
            F.col("a.experiment").alias("experiment_a"),
            F.col("b.experiment").alias("experiment_b"),
        )
        .agg(
            F.count("*").alias("days"),
            F.avg(difference).alias("mean_diff"),
            t_stat.alias("t_stat"),
        )
        .filter(F.col("days") >= 2)
    )


def daily_rank_correlation(
    runs: DataFrame, crowded_days: DataFrame | None = None
) -> DataFrame:
    """Compute Spearman's rho of prediction and return per experiment and day with 3+ tickers.

    `crowded_days` holds the skewed `experiment, dt` keys, with too many tickers to sort in one
    task. It is computed from `runs` by default; pass it in if a cheaper source is available.
    """

    def correlate(df: DataFrame, is_large: bool) -> DataFrame:
        for col_name in ("prediction", "ret"):
            df = with_mean_rank(
                df, CROSS_SECTION_KEY, col_name, "ticker", f"{col_name}_rank", is_large
            )
        rho = F.round(pearson(F.col("prediction_rank"), F.col("ret_rank")), 9)
        return df.groupBy(*CROSS_SECTION_KEY).agg(
            F.count("*").alias("tickers"), rho.alias("rank_correlation")
        )

    pairs = filter_scored_pairs(runs).select(*RUN_KEY, "dt", "ret", "prediction")
    if crowded_days is None:
        crowded_days = find_large_groups(pairs, CROSS_SECTION_KEY)
    return transform_by_group_size(pairs, crowded_days, correlate).filter(
        F.col("tickers") >= 3
    )
