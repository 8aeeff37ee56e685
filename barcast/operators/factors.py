"""The first principal factor of each fund's member returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.funds import MEMBER_KEY, assign_blocks
from barcast.operators.skew import (
    transform_by_group_size,
    salted_join,
    find_large_groups,
    join_lookup,
    repartition_by_keys,
)
from barcast.operators.vectors import to_dense_matrix, build_series_vectors
from barcast.scratch import materialize

MEMBERS_PER_TASK = 2048


def compute_principal_factor(
    members: DataFrame, returns: DataFrame, members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Compute each member's factor `loading` and the fund's `explained` variance ratio.

    The loadings are the leading unit eigenvector of the uncentred Gram matrix of member returns,
    signed so that the largest in magnitude is positive. Missing returns are treated as 0, and
    members with no nonzero return are excluded.
    """
    nonzero_returns = returns.filter(F.col("ret") != 0)

    def compute_loadings(df: DataFrame, is_large: bool) -> DataFrame:
        return (
            _compute_loadings_via_gram_matrix(df, nonzero_returns, members_per_task)
            if is_large
            else _compute_loadings_directly(df, nonzero_returns)
        )

    large_funds = find_large_groups(members, ["fund"], members_per_task)
    return transform_by_group_size(members, large_funds, compute_loadings).withColumn(
        "loading", F.round("loading", 8)
    )


def _compute_loadings_directly(
    members: DataFrame, nonzero_returns: DataFrame
) -> DataFrame:
    panels = repartition_by_keys(
        salted_join(members, build_series_vectors(nonzero_returns)), ["fund"]
    ).groupBy("fund")
    schema = "fund string, ticker string, loading double, explained double"
    return panels.applyInArrow(_compute_member_loadings, schema)


def _compute_loadings_via_gram_matrix(
    members: DataFrame, nonzero_returns: DataFrame, members_per_task: int
) -> DataFrame:
    """Compute loadings for funds with too many members for a single task.

    The day-by-day Gram matrix has the same nonzero eigenvalues as the member-by-member one, but
    its size is bounded by the number of days and it can be summed over blocks of members. Its
    leading eigenvector is the factor's daily series, and a member's loading is the projection of
    its returns onto that series.
    """
    block_assignments = assign_blocks(members, members_per_task)
    factors = (
        repartition_by_keys(
            salted_join(block_assignments, build_series_vectors(nonzero_returns)),
            ["fund", "block"],
        )
        .groupBy("fund", "block")
        .applyInArrow(
            _compute_day_gram_matrix,
            "fund string, day bigint, earlier_day bigint, product double",
        )
        .groupBy("fund", "day", "earlier_day")
        .agg(F.sum("product").alias("product"))
        .groupBy("fund")
        .applyInArrow(
            _compute_day_weights,
            "fund string, day bigint, weight double, explained double",
        )
    )
    daily_returns = nonzero_returns.select(
        "ticker", F.unix_date("dt").cast("long").alias("day"), "ret"
    )
    raw_loadings = materialize(
        salted_join(members, daily_returns)
        .join(factors, ["fund", "day"])
        .groupBy(*MEMBER_KEY, "explained")
        .agg(F.sum(F.col("ret") * F.col("weight")).alias("loading"))
    )
    largest_loadings = raw_loadings.groupBy("fund").agg(
        F.max_by("loading", F.abs("loading")).alias("largest")
    )
    loading = (F.col("loading") * F.sign("largest")).alias("loading")
    return join_lookup(raw_loadings, largest_loadings, ["fund"]).select(
        *MEMBER_KEY, loading, "explained"
    )


def _compute_member_loadings(panel: pa.Table) -> pa.Table:
    panel = panel.sort_by("ticker")
    matrix, _ = to_dense_matrix(panel)
    _, loading, explained = _compute_leading_eigenpair(matrix @ matrix.T)
    result = panel.select(MEMBER_KEY).append_column("loading", pa.array(loading))
    return result.append_column("explained", pa.repeat(explained, len(panel)))


def _compute_day_gram_matrix(block: pa.Table) -> pa.Table:
    matrix, days = to_dense_matrix(block)
    gram = np.tril(matrix.T @ matrix)
    row_idx, col_idx = np.nonzero(gram)
    return pa.table(
        {
            "fund": pa.repeat(block["fund"][0], len(row_idx)),
            "day": days[row_idx],
            "earlier_day": days[col_idx],
            "product": gram[row_idx, col_idx],
        }
    )


def _compute_day_weights(cells: pa.Table) -> pa.Table:
    days, row_idx = np.unique(cells["day"].to_numpy(), return_inverse=True)
    col_idx = days.searchsorted(cells["earlier_day"].to_numpy())
    gram = np.zeros((len(days), len(days)))
    gram[row_idx, col_idx] = cells["product"].to_numpy()
    eigenvalue, factor, explained = _compute_leading_eigenpair(gram)
    return pa.table(
        {
            "fund": pa.repeat(cells["fund"][0], len(days)),
            "day": days,
            "weight": factor / np.sqrt(eigenvalue),
            "explained": pa.repeat(explained, len(days)),
        }
    )


def _compute_leading_eigenpair(gram: np.ndarray) -> tuple[float, np.ndarray, float]:
    """Return the largest eigenvalue, its eigenvector and its fraction of the trace.

    Only the lower triangle of `gram` is read.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    leading_vector = eigenvectors[:, -1] * np.sign(
        eigenvectors[np.abs(eigenvectors[:, -1]).argmax(), -1]
    )
    return eigenvalues[-1], leading_vector, float(eigenvalues[-1] / gram.trace())
