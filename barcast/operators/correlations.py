"""Pairwise correlations between stocks in the same fund, and clustering based on them.

Each fund's correlation matrix is partitioned into bounded-size tiles, each computed with a few
matrix products. This avoids a row per pair and day, and distributes large funds across tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.components import find_connected_components
from barcast.operators.funds import assign_blocks
from barcast.operators.skew import salted_join, join_lookup, repartition_by_keys
from barcast.operators.vectors import to_dense_matrix, build_series_vectors

MIN_COMMON_DAYS = 30
CORRELATION_THRESHOLD = 0.6
MEMBERS_PER_BLOCK = 256

_PAIR_SCHEMA = "ticker_a string, ticker_b string, days bigint, correlation double"
# A variance below this fraction of the raw sum of squares is unreliable due to cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def member_correlations(
    members: DataFrame,
    returns: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Compute the return correlation of each pair of tickers that share a fund.

    Only common dates are used, and a pair needs at least `min_days` of them. The correlation is
    null if either series is constant on those dates.
    """
    return (
        _correlate_pairs_by_fund(members, returns, min_days, block_members)
        .groupBy("ticker_a", "ticker_b")
        .agg(
            F.count("*").alias("shared_funds"),
            F.max("days").alias("days"),
            F.max("correlation").alias("correlation"),
        )
    )


def cluster_by_correlation(
    tickers: DataFrame,
    members: DataFrame,
    returns: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Label each row of `tickers` with its cluster's minimum ticker and the cluster size.

    Clusters are the connected components of the graph whose edges are the pairs from
    `member_correlations` with a correlation of at least `threshold`.
    """
    pairs = _correlate_pairs_by_fund(
        members, returns, MIN_COMMON_DAYS, MEMBERS_PER_BLOCK, threshold
    )
    edges = pairs.select("ticker_a", "ticker_b")
    non_roots = find_connected_components(edges).toDF("ticker", "cluster_ticker")
    cluster_sizes = non_roots.groupBy("cluster_ticker").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("ticker", F.col("cluster_ticker"))
    clustered = join_lookup(non_roots, cluster_sizes, ["cluster_ticker"]).unionByName(
        roots
    )
    return tickers.join(clustered, "ticker", "left").select(
        "ticker",
        F.coalesce("cluster_ticker", "ticker").alias("cluster_ticker"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _correlate_pairs_by_fund(
    members: DataFrame,
    returns: DataFrame,
    min_days: int,
    block_members: int,
    threshold: float | None = None,
) -> DataFrame:
    """Correlate each fund's member pairs, filtering by `threshold` within each tile if given."""
    tile_assignments = (
        assign_blocks(members, block_members)
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "ticker",
            "block",
            "fund",
            F.least("block", "facing").alias("tile_row"),
            F.greatest("block", "facing").alias("tile_column"),
        )
    )
    vectors = build_series_vectors(returns).where(F.size("days") >= min_days)
    tile_key = ["fund", "tile_row", "tile_column"]

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, min_days, threshold)

    return (
        repartition_by_keys(salted_join(tile_assignments, vectors), tile_key)
        .groupBy(*tile_key)
        .applyInArrow(correlate, _PAIR_SCHEMA)
    )


def _correlate_tile(tile: pa.Table, min_days: int, threshold: float | None) -> pa.Table:
    tile = tile.sort_by("ticker")
    matrix, _ = to_dense_matrix(tile, absent=np.nan)
    block_ids = tile["block"].to_numpy()
    tile_row = tile["tile_row"][0].as_py()
    tile_column = tile["tile_column"][0].as_py()
    left = np.flatnonzero(block_ids == tile_row)
    right = np.flatnonzero(block_ids == tile_column)
    days, correlation = _pairwise_pearson(matrix[left], matrix[right], min_days)
    mask = days >= min_days
    if threshold is not None:
        mask &= correlation >= threshold
    i, j = np.nonzero(np.triu(mask, 1) if tile_row == tile_column else mask)
    return pa.table(
        {
            "ticker_a": tile["ticker"].take(np.minimum(left[i], right[j])),
            "ticker_b": tile["ticker"].take(np.maximum(left[i], right[j])),
            "days": days[i, j].astype(np.int64),
            "correlation": pa.array(correlation[i, j], from_pandas=True),
        }
    )


def _pairwise_pearson(
    a: np.ndarray, b: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return common day counts and correlations between rows of `a` and `b`; NaN means missing."""
    has_a = (~np.isnan(a)).astype(float)
    has_b = (~np.isnan(b)).astype(float)
    a, b = np.nan_to_num(a), np.nan_to_num(b)
    days = has_a @ has_b.T
    sum_a, sum_b = a @ has_b.T, has_a @ b.T
    sum_sq_a = (a * a) @ has_b.T
    sum_sq_b = has_a @ (b * b).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_a = sum_sq_a - sum_a**2 / days
        sq_dev_b = sum_sq_b - sum_b**2 / days
        correlation = (a @ b.T - sum_a * sum_b / days) / np.sqrt(sq_dev_a * sq_dev_b)
    is_unstable = (sq_dev_a < _CANCELLATION_TOLERANCE * sum_sq_a) | (
        sq_dev_b < _CANCELLATION_TOLERANCE * sum_sq_b
    )
    for i, j in np.argwhere(is_unstable & (days >= min_days)):
        common = has_a[i] * has_b[j] > 0
        x, y = a[i, common], b[j, common]
        correlation[i, j] = (
            np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan
        )
    return days, correlation.clip(-1, 1)
