"""Ensemble weights that blend each ticker's experiments to minimize training error."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.runs import filter_scored_pairs
from barcast.operators.vectors import to_dense_matrix, build_series_vectors
from barcast.schemas import RUN_KEY

MIN_BLEND_DAYS = 30
_GRADIENT_TOLERANCE = 1e-13


def compute_blend_weights(runs: DataFrame, min_days: int = MIN_BLEND_DAYS) -> DataFrame:
    """Compute per-ticker non-negative weights that sum to 1 and minimize the blended squared error.

    Only runs with at least `min_days` scored training rows are included, and they are evaluated on
    their common dates. Each task holds one vector per experiment in memory, spanning all dates.
    """

    def fit_weights(vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("experiment")
        errors, _ = to_dense_matrix(vectors, absent=np.nan)
        errors = errors[:, ~np.isnan(errors).any(axis=0)].T
        if len(errors) < min_days:
            vectors = vectors.slice(0, 0)
            weights = np.empty(0)
            mse = 0.0
        else:
            weights = _solve_min_norm_weights(errors)
            mse = float(np.mean((errors @ weights) ** 2))
        return pa.table(
            {
                "ticker": vectors["ticker"],
                "experiment": vectors["experiment"],
                "days": pa.repeat(len(errors), len(vectors)),
                "weight": weights,
                "blend_mse": pa.repeat(mse, len(vectors)),
            }
        )

    residuals = filter_scored_pairs(runs, "train").withColumn(
        "error", F.col("prediction") - F.col("ret")
    )
    schema = (
        "ticker string, experiment string, days bigint, weight double, blend_mse double"
    )
    return (
        build_series_vectors(residuals, "error", RUN_KEY)
        .filter(F.size("days") >= min_days)
        .groupBy("ticker")
        .applyInArrow(fit_weights, schema)
    )


def _solve_min_norm_weights(errors: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of the columns.

    They are the normalized non-negative least-squares solution of `errors @ v = 0, sum(v) = 1`.
    Columns are first scaled to unit norm so that an outlier run cannot dominate numerically.
    """
    norms = np.linalg.norm(errors, axis=0)
    if norms.min() == 0:
        return np.eye(len(norms))[norms.argmin()]
    scales = norms.min() / norms
    matrix = np.vstack([np.linalg.qr(errors / norms, mode="r"), scales])
    weights = scales * _solve_nnls(matrix, np.eye(len(matrix))[-1])
    return weights / weights.sum()


def _solve_nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares with the active-set method of Lawson and Hanson (1974)."""
    solution = np.zeros(matrix.shape[1])
    for _ in range(30 * len(solution)):
        passive_set = solution > 0
        neg_gradient = np.where(passive_set, 0, matrix.T @ (target - matrix @ solution))
        if neg_gradient.max() <= _GRADIENT_TOLERANCE:
            break
        passive_set[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(solution)
            candidate[passive_set] = np.linalg.lstsq(matrix[:, passive_set], target)[0]
            negative_idx = np.flatnonzero(candidate < 0)
            if not len(negative_idx):
                break
            step_sizes = solution[negative_idx] / (
                solution[negative_idx] - candidate[negative_idx]
            )
            solution += step_sizes.min() * (candidate - solution)
            passive_set[negative_idx[step_sizes.argmin()]] = False
        solution = candidate
    return solution
