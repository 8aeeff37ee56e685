"""Approximate nearest neighbour search over stock return series, avoiding an all-pairs comparison.

Tickers are assigned to overlapping cells of bounded size, each around a randomly sampled pivot, and
compared exactly within each cell. Refinement passes then compare tickers that share a neighbour
(Dong et al., "Efficient K-Nearest Neighbor Graph Construction", 2011) until convergence.
The cost is roughly linear in the number of tickers.
"""

import itertools
import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.skew import cogroup, join_lookup, repartition_by_keys
from barcast.operators.vectors import VectorBatch, row_views, build_series_vectors
from barcast.scratch import materialize

MIN_NONZERO_RETURNS = 100
TICKERS_PER_CELL = 2048
CELLS_PER_TICKER = 8
# Refinement stops once a pass raises the mean similarity by less than this.
MIN_REFINEMENT_GAIN = 0.005

_MIN_LEADERS, _MAX_LEADERS = 16, 4096
_SKETCH_LENGTH = 1024
_TICKERS_PER_ROUTING_TASK = 4096
_NEIGHBOURHOODS_PER_CELL = 32
_REVERSE_NEIGHBOURS_PER_NEIGHBOURHOOD = 32
# Densify this many series at a time, so that a task never holds a second copy of its cell.
_ROWS_PER_CHUNK = 256
_ROWS_IN_CACHE = 16

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    returns: DataFrame,
    count: int = 5,
    min_nonzero_returns: int = MIN_NONZERO_RETURNS,
    cell_tickers: int = TICKERS_PER_CELL,
    max_refinements: int | None = None,
) -> DataFrame:
    """Find each ticker's `count` approximate nearest neighbours, ranked by `place`.

    Tickers with fewer than `min_nonzero_returns` nonzero returns are excluded. `similarity` is the
    exact cosine similarity of two return series, with missing returns treated as 0; only the
    choice of neighbours is approximate. Refinement runs until convergence, and a warning is logged
    if `max_refinements` is reached first.
    """
    nonzero_returns = returns.filter(F.col("ret") != 0)
    vectors = materialize(
        build_series_vectors(nonzero_returns).filter(
            F.size("days") >= min_nonzero_returns
        )
    )
    num_tickers = vectors.count()

    # Small hash buckets serve as extra cells, so that every ticker has enough candidates.
    hash_bucket = F.pmod(
        F.xxhash64("ticker"), F.lit(max(1, num_tickers // (64 + 4 * count)))
    )
    pivot_assignments = _assign_cells_by_pivot(vectors, num_tickers, cell_tickers)
    assignments = pivot_assignments.union(
        vectors.select("ticker", F.xxhash64(hash_bucket))
    )
    neighbours = materialize(
        _select_top_neighbours(
            _search_cells(assignments.join(vectors, "ticker"), count), count
        )
    )
    for iteration in itertools.islice(itertools.count(), max_refinements):
        previous_similarity = _mean_similarity(neighbours)
        assignments = _assign_cells_by_neighbour(
            neighbours, math.ceil(num_tickers / _NEIGHBOURHOODS_PER_CELL), iteration
        )
        candidates = _search_cells(assignments.join(vectors, "ticker"), count)
        neighbours = materialize(
            _select_top_neighbours(
                candidates.unionByName(neighbours.drop("place")), count
            )
        )
        if _mean_similarity(neighbours) - previous_similarity < MIN_REFINEMENT_GAIN:
            return neighbours
    _log.warning(
        "The neighbour search was still improving after %d refinements", max_refinements
    )
    return neighbours


def _search_cells(cell_vectors: DataFrame, count: int) -> DataFrame:
    """Return each ticker's `count` most similar tickers within each of its cells."""

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, count)

    cells = repartition_by_keys(cell_vectors, ["cell"]).groupBy("cell")
    return cells.applyInArrow(
        search_cell, "ticker string, neighbour string, similarity double"
    )


def _search_cell(cell: pa.Table, count: int) -> pa.Table:
    order = pc.sort_indices(cell["ticker"]).to_numpy()
    tickers = cell["ticker"].take(order)
    series = VectorBatch(cell)

    def get_unit_vectors(rows: slice | np.ndarray) -> np.ndarray:
        return _normalise_rows(series.matrix(order[rows]))

    k = min(count, len(cell) - 1)
    chunks = _chunk_slices(len(cell))
    cosines = np.empty((len(cell), len(cell)))
    nearest = np.empty((k, len(cell)), int)
    similarity = np.empty((k, len(cell)))
    for chunk_idx, chunk in enumerate(chunks):
        chunk_vectors = get_unit_vectors(chunk)
        cosines[chunk, chunk] = chunk_vectors @ chunk_vectors.T
        np.fill_diagonal(cosines[chunk, chunk], -np.inf)
        for other_chunk in chunks[chunk_idx + 1 :]:
            cosines[chunk, other_chunk] = (
                chunk_vectors @ get_unit_vectors(other_chunk).T
            )
            cosines[other_chunk, chunk] = cosines[chunk, other_chunk].T
        nearest[:, chunk] = np.argpartition(-cosines[chunk], k, axis=1)[:, :k].T
        # Recompute each pair separately so identical series get bit-identical similarities and tie.
        for i, neighbour_idx in enumerate(nearest[:, chunk]):
            similarity[i, chunk] = np.einsum(
                "ij,ij->i", chunk_vectors, get_unit_vectors(neighbour_idx)
            )
    return pa.table(
        {
            "ticker": tickers.take(np.tile(np.arange(len(cell)), k)),
            "neighbour": tickers.take(nearest.ravel()),
            "similarity": similarity.ravel().clip(-1, 1),
        }
    )


def _select_top_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("ticker").orderBy(
        F.desc("similarity"), "neighbour"
    )
    return (
        candidates.repartition("ticker")
        .groupBy("ticker", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select("ticker", "place", "neighbour", "similarity")
    )


def _mean_similarity(neighbours: DataFrame) -> float:
    return neighbours.agg(F.avg("similarity")).first()[0] or 0.0


def _assign_cells_by_pivot(
    vectors: DataFrame, num_tickers: int, cell_tickers: int
) -> DataFrame:
    """Return `ticker, cell`, assigning each ticker to several pivots and splitting oversized cells."""
    sketch = F.arrow_udf(_compute_sketches, "array<float>")("days", "values").alias(
        "sketch"
    )
    sketches = materialize(vectors.select("ticker", sketch))
    root_cell = sketches.withColumns(
        {"cell": F.lit(0).cast("long"), "count": F.lit(max(num_tickers, 1))}
    )
    assignments = materialize(
        _split_cells(root_cell, cell_tickers, CELLS_PER_TICKER, 0)
    )
    max_size = math.inf
    for level in itertools.count(1):
        oversized_cells = (
            assignments.groupBy("cell").count().filter(F.col("count") > cell_tickers)
        )
        previous_max_size = max_size
        max_size = oversized_cells.agg(F.max("count")).first()[0]
        if max_size is None:
            return assignments
        members = join_lookup(assignments, oversized_cells, ["cell"])
        if max_size < previous_max_size:
            reassigned = _split_cells(
                members.join(sketches, "ticker"), cell_tickers, 1, level
            )
        else:
            # The last split did not shrink the largest cell, so fall back to hash partitioning.
            num_parts = F.ceil(2 * F.col("count") / cell_tickers)
            part = F.pmod(F.xxhash64("ticker", F.lit(level)), num_parts)
            reassigned = members.select(
                "ticker", F.xxhash64("cell", part).alias("cell")
            )
        assignments = materialize(
            reassigned.unionByName(
                join_lookup(assignments, oversized_cells, ["cell"], "left_anti")
            )
        )


def _split_cells(
    members: DataFrame, cell_tickers: int, cells_per_ticker: int, level: int
) -> DataFrame:
    """Reassign each member to the cells of its `cells_per_ticker` nearest pivots.

    Large cells are processed by multiple tasks.
    """
    cell_size = F.col("count")
    half_full_cells = 2 * cells_per_ticker * cell_size / cell_tickers
    target_pivots = F.least(
        F.greatest(half_full_cells, F.lit(_MIN_LEADERS)), F.lit(_MAX_LEADERS)
    )
    num_parts = F.ceil(cell_size / _TICKERS_PER_ROUTING_TASK)
    salted_members = members.withColumn("part", F.pmod(F.xxhash64("ticker"), num_parts))
    replicated_pivots = (
        members.withColumn("new_cell", F.xxhash64("ticker", "cell", F.lit(level)))
        .filter(F.pmod("new_cell", cell_size) < target_pivots)
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    )

    def assign_to_pivots(part: pa.Table, pivots: pa.Table) -> pa.Table:
        if not len(part) or not len(pivots):
            return part.select(["ticker", "cell"])
        part = part.sort_by("ticker")
        pivots = pivots.sort_by("new_cell")
        # Mean-centre the pivots: shared components, such as market moves, do not distinguish them.
        pivot_sketches = _sketch_matrix(pivots)
        scores = (
            _sketch_matrix(part)
            @ _normalise_rows(pivot_sketches - pivot_sketches.mean(axis=0)).T
        )
        # Add jitter to spread identical series across pivots.
        scores += 1e-4 * np.random.default_rng(level).random(scores.shape, np.float32)
        k = min(cells_per_ticker, len(pivots))
        nearest_pivots = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        tickers = part["ticker"].take(np.repeat(np.arange(len(part)), k))
        return pa.table(
            {"ticker": tickers, "cell": pivots["new_cell"].take(nearest_pivots.ravel())}
        )

    cogrouped = cogroup(salted_members, replicated_pivots, ["cell", "part"])
    return cogrouped.applyInArrow(assign_to_pivots, "ticker string, cell bigint")


def _assign_cells_by_neighbour(
    neighbours: DataFrame, num_cells: int, iteration: int
) -> DataFrame:
    """Return `ticker, cell`, grouping each ticker with its neighbours and reverse neighbours.

    When a ticker has many reverse neighbours, they are salted across several cells.
    """
    num_salts = F.ceil(F.count("*") / _REVERSE_NEIGHBOURS_PER_NEIGHBOURHOOD).alias(
        "circles"
    )
    edges = join_lookup(
        neighbours, neighbours.groupBy("neighbour").agg(num_salts), ["neighbour"]
    )
    ticker_hash = F.xxhash64("ticker", F.lit(0).cast("long"), F.lit(iteration))
    neighbour_hash = F.xxhash64(
        "neighbour", F.pmod(ticker_hash, "circles"), F.lit(iteration)
    )
    return (
        edges.withColumn("centre", F.explode(F.array(ticker_hash, neighbour_hash)))
        .withColumn("cell", F.pmod("centre", F.lit(num_cells)))
        .select(F.explode(F.array("ticker", "neighbour")).alias("ticker"), "cell")
        .distinct()
    )


def _compute_sketches(days: pa.Array, values: pa.Array) -> pa.Array:
    """Compute a normalised count sketch of each series, roughly preserving cosine similarity."""
    signs = np.random.default_rng(0).choice([-1.0, 1.0], 64 * _SKETCH_LENGTH)
    sketches = np.empty((len(days), _SKETCH_LENGTH))
    for sketch, row_days, row_values in zip(
        sketches, row_views(days), row_views(values)
    ):
        sketch[:] = np.bincount(
            row_days % _SKETCH_LENGTH,
            row_values * signs[row_days % len(signs)],
            _SKETCH_LENGTH,
        )
    return pa.array(list(_normalise_rows(sketches).astype(np.float32)))


def _sketch_matrix(table: pa.Table) -> np.ndarray:
    return table["sketch"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise every nonzero row in place."""
    for chunk in _chunk_slices(len(matrix), _ROWS_IN_CACHE):
        norms = np.linalg.norm(matrix[chunk], axis=1, keepdims=True)
        matrix[chunk] /= np.where(norms > 0, norms, 1)
    return matrix


def _chunk_slices(num_rows: int, chunk_size: int = _ROWS_PER_CHUNK) -> list[slice]:
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]
