"""Confidence intervals for each run's profit, using a monthly block bootstrap."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import denoised_columns
from barcast.functions.trading import rule_profits
from barcast.operators.runs import with_trade_position
from barcast.schemas import RUN_KEY

BOOTSTRAP_RESAMPLES = 2000
MIN_MONTHS = 3
INTERVAL_QUANTILES = (0.025, 0.975)


def bootstrap_profit_interval(
    runs: DataFrame, num_resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute each run's total `follow` profit with a bootstrap standard error and 95% interval.

    Resampling whole months preserves the serial dependence between nearby days. Spark aggregates
    each run to monthly sums first, so the samples are never materialized as rows. The random draws
    depend only on the run key and `seed`.
    """

    @F.pandas_udf("std_error double, low double, high double")
    def resample(monthly_profits: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        summaries = []
        for profits, run_seed in zip(monthly_profits, seeds.to_numpy().view(np.uint64)):
            samples = np.random.default_rng(run_seed).choice(
                profits, (num_resamples, len(profits))
            )
            totals = samples.sum(axis=1)
            summaries.append(
                [
                    totals.std(),
                    *np.quantile(totals, INTERVAL_QUANTILES, method="inverted_cdf"),
                ]
            )
        return pd.DataFrame(summaries, columns=["std_error", "low", "high"])

    interval = resample("sums", F.xxhash64(*RUN_KEY, F.lit(seed))).alias("interval")
    return (
        with_trade_position(runs)
        .groupBy(*RUN_KEY, F.trunc("dt", "month"))
        .agg(F.sum(rule_profits()["follow"]).alias("profit"))
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("months"),
            F.sum("profit").alias("total"),
            F.sort_array(F.collect_list("profit")).alias("sums"),
        )
        .where(F.col("months") >= MIN_MONTHS)
        .select(*RUN_KEY, "months", "total", interval)
        .select(*RUN_KEY, "months", "total", "interval.*")
        .withColumns(denoised_columns("total", "std_error", "low", "high"))
    )
