"""Statistics for per-ticker return series (`ticker, dt, ret`) and for grouped values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import denoised_columns, null_to_zero
from barcast.functions.statistics import pearson
from barcast.functions.times import date_ordered_window, cumulative_window
from barcast.schemas import BAR_KEY, TICKER_KEY

TRADING_DAYS_PER_MONTH = 21
DAILY_DECAY = 0.94
# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_rolling_statistics(
    returns: DataFrame,
    window_rows: int = TRADING_DAYS_PER_MONTH,
    decay: float = DAILY_DECAY,
) -> DataFrame:
    """Compute the rolling count, mean and sample stddev of returns, plus `ewma_volatility`."""
    rolling_window = date_ordered_window(TICKER_KEY).rowsBetween(1 - window_rows, 0)
    rolling_stats = returns.withColumns(
        {
            "n": F.count("ret").over(rolling_window),
            "mean_ret": F.avg("ret").over(rolling_window),
            "volatility": F.stddev_samp("ret").over(rolling_window),
        }
    )
    metric_cols = ("mean_ret", "volatility", "ewma_volatility")
    return (
        with_ewma_volatility(rolling_stats, decay)
        .select(*BAR_KEY, "n", *metric_cols)
        .withColumns(denoised_columns(*metric_cols))
    )


def with_ewma_volatility(returns: DataFrame, decay: float = DAILY_DECAY) -> DataFrame:
    """Add `ewma_volatility`, the exponentially weighted volatility sqrt(v).

    v starts as the first r*r, and each later non-null return r sets v = decay*v + (1 - decay)*r*r.
    The recursion unrolls into a cumulative sum of terms scaled by decay**-k. To avoid overflow, k
    resets in blocks over which a weight decays by a factor of 1e-100. Each block carries over the
    previous block's sum; older contributions are negligible.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_size = math.ceil(-100 / math.log10(decay))
    obs_index, ret = F.col("_seen"), F.col("ret")
    block_offset = obs_index % block_size
    scale = F.pow(F.lit(decay), block_offset)
    term = F.when(obs_index == 0, 1.0).otherwise(1 - decay) * ret * ret / scale
    block_sums = (
        returns.withColumn(
            "_seen", F.count("ret").over(cumulative_window(TICKER_KEY)) - 1
        )
        .withColumn("_block", F.floor(obs_index / block_size))
        .withColumn(
            "_sum", F.sum(term).over(cumulative_window([*TICKER_KEY, "_block"]))
        )
    )
    previous_block = (
        Window.partitionBy(*TICKER_KEY).orderBy("_block").rangeBetween(-1, -1)
    )
    carryover = null_to_zero(F.max("_sum").over(previous_block)) * decay**block_size
    volatility = F.sqrt((F.col("_sum") + carryover) * scale)
    return block_sums.select(*returns.columns, volatility.alias("ewma_volatility"))


def compute_lagged_correlations(
    df: DataFrame,
    keys: Sequence[str],
    x_col: str,
    y_col: str,
    shifts: range,
    min_pairs: int,
) -> DataFrame:
    """Correlate `x_col` with `y_col` `shift` rows ahead, for each series and shift.

    Rows with nulls count towards the shift. The correlation is null with fewer than `min_pairs`
    pairs. All shifts share one sort per series and are aggregated without an extra shuffle.
    """
    window = date_ordered_window(keys)
    shifted_values = F.array(*[F.lead(y_col, shift).over(window) for shift in shifts])
    pairs = df.select(
        *keys, F.col(x_col).alias("x"), shifted_values.alias("partners")
    ).select(*keys, "x", F.posexplode("partners").alias("place", "y"))
    pair_count = F.regr_count("x", "y")
    shift = (F.col("place") * shifts.step + shifts.start).alias("shift")
    return pairs.groupBy(*keys, shift).agg(
        pair_count.alias("pairs"),
        F.when(pair_count >= min_pairs, pearson(F.col("x"), F.col("y"))).alias(
            "correlation"
        ),
    )


def compute_autocorrelation(returns: DataFrame, max_lag: int = 10) -> DataFrame:
    """Compute each ticker's return autocorrelation at lags of 1 to `max_lag` bars."""
    correlations = compute_lagged_correlations(
        returns, TICKER_KEY, "ret", "ret", range(-max_lag, 0), min_pairs=3
    )
    return correlations.select(
        "ticker", (-F.col("shift")).alias("lag_rows"), "pairs", "correlation"
    )


def compute_approx_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles per group, with the exact non-null count `n`.

    Each percentile is an observed value, not an interpolation. Mergeable sketches are built before
    the shuffle, so groups can be of any size.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    aggregated = (
        df.dropna(subset=value_col)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(value_col, quantiles, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    exploded = aggregated.select(
        *keys, "n", F.explode(percentile_map).alias("percentile", "value")
    )
    return exploded.select(*keys, "percentile", "n", "value")
