"""Test correlations, clusters, factors and neighbours against brute-force references."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barcast.operators import components, correlations, factors, neighbours
from barcast.plans import market
from tests.building import NAN, make_returns, table
from tests.comparing import run_query, assert_same_rows


def generate_sector_returns(
    num_sectors: int, sector_size: int, num_days: int
) -> dict[str, np.ndarray]:
    """Generate synthetic returns with a shared market factor and a stronger per-sector factor."""
    rng = np.random.default_rng(0)
    factor_returns = 0.5 * rng.normal(size=num_days) + rng.normal(
        size=(num_sectors, 1, num_days)
    )
    values = 0.01 * (
        factor_returns + 0.7 * rng.normal(size=(num_sectors, sector_size, num_days))
    )
    values[rng.random(values.shape) < 0.05] = NAN
    return {
        f"S{sector}-{n}": values[sector, n]
        for sector in range(num_sectors)
        for n in range(sector_size)
    }


def make_single_fund_df(spark, tickers):
    return table(
        spark, "fund string, ticker string", [("f", ticker) for ticker in tickers]
    )


def load_return_matrix(duck) -> pd.DataFrame:
    returns_pdf = run_query(duck, "SELECT ticker, dt, ret FROM stocks").to_pandas()
    return returns_pdf.pivot(index="dt", columns="ticker", values="ret").fillna(0)


def approximate_neighbour_recall(
    actual: pd.DataFrame, matrix: pd.DataFrame, tolerance: float
) -> float:
    """Return the fraction of neighbours in the true top k, within a similarity tolerance.

    Also assert that every ticker has a complete, ordered ranking with exact similarities.
    """
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    similarities = normalized.T @ normalized
    k = min(5, len(matrix.columns) - 1)
    hits = []
    assert set(actual.ticker) == set(matrix.columns)
    for ticker, group in actual.sort_values("place").groupby("ticker"):
        candidates = similarities[ticker].drop(ticker)
        assert list(group.place) == list(range(1, k + 1))
        assert group.neighbour.is_unique and group.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            group.similarity, candidates[group.neighbour], atol=1e-12
        )
        hits += list(group.similarity >= candidates.nlargest(k).min() - tolerance)
    return np.mean(hits)


def test_blocked_correlations_cover_each_pair_once(spark):
    series = generate_sector_returns(2, 10, 60) | {
        "STEADY": np.full(60, 0.1),
        "FEW": [0.1, 0.2] * 14 + [NAN] * 32,
    }
    series["NEARLY STEADY"] = 0.1 + 1e-7 * series["S0-0"]
    result_df = correlations.member_correlations(
        make_single_fund_df(spark, series), make_returns(spark, series), block_members=4
    )
    pairs = result_df.toPandas()
    expected_matrix = pd.DataFrame(series).corr(min_periods=30)
    assert len(pairs) == 22 * 21 // 2
    assert (pairs.shared_funds == 1).all() and (pairs.ticker_a < pairs.ticker_b).all()
    expected = [
        expected_matrix.loc[a, b] for a, b in zip(pairs.ticker_a, pairs.ticker_b)
    ]
    np.testing.assert_allclose(pairs.correlation, expected, atol=1e-7)
    assert pairs.correlation.isna().sum() == 21


def test_connected_components_label_chains_and_stars_with_min_node(spark):
    chain = [int(node) for node in np.random.default_rng(0).permutation(200)]
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(300, 400)), (600, 600)]
    actual = components.find_connected_components(
        table(spark, "a int, b int", edges)
    ).collect()
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 500]
    ]
    assert sorted(map(tuple, actual)) == expected


def test_loadings_match_leading_eigenvector(spark, odd_dir, odd_duck):
    matrix = load_return_matrix(odd_duck)
    actual = market.panel_principal_factor(spark, odd_dir).toPandas()
    expected_members = run_query(
        odd_duck,
        "SELECT * FROM members WHERE ticker IN (SELECT ticker FROM stocks WHERE ret <> 0)",
    )
    assert sorted(zip(actual.fund, actual.ticker)) == sorted(
        zip(*expected_members.to_pydict().values())
    )
    for _, group in actual.groupby("fund"):
        _, singular_values, vt = np.linalg.svd(
            matrix[group.ticker], full_matrices=False
        )
        leading_vector = vt[0] * np.sign(max(vt[0], key=abs))
        np.testing.assert_allclose(group.loading, leading_vector, atol=1e-8)
        np.testing.assert_allclose(
            group.explained, singular_values[0] ** 2 / (singular_values**2).sum()
        )


def test_distributed_principal_factor_matches_single_task_result(spark):
    series = generate_sector_returns(3, 10, 40) | {"STILL": np.zeros(40)}
    inputs = make_single_fund_df(spark, series), make_returns(spark, series)
    distributed_df = factors.compute_principal_factor(*inputs, members_per_task=7)
    assert_same_rows(
        distributed_df.toArrow(), factors.compute_principal_factor(*inputs).toArrow()
    )


def test_neighbours_are_exact_for_small_market(spark, odd_dir, odd_duck):
    matrix = load_return_matrix(odd_duck)
    actual = market.similar_tickers_approx(spark, odd_dir).toPandas()
    assert (
        approximate_neighbour_recall(
            actual, matrix.loc[:, (matrix != 0).sum() >= 100], 1e-12
        )
        == 1
    )


def test_neighbours_are_exact_across_blocks(spark):
    series = generate_sector_returns(70, 8, 120)
    actual = neighbours.find_nearest_neighbours(make_returns(spark, series)).toPandas()
    assert (
        approximate_neighbour_recall(actual, pd.DataFrame(series).fillna(0), 1e-12) == 1
    )


def test_neighbour_recall_is_high_across_cells_with_duplicate_series(spark):
    series = generate_sector_returns(50, 8, 150)
    series |= {f"COPY{n}": series["S0-0"] for n in range(200)}
    actual = neighbours.find_nearest_neighbours(
        make_returns(spark, series), cell_tickers=40
    ).toPandas()
    assert (
        approximate_neighbour_recall(actual, pd.DataFrame(series).fillna(0), 0.05)
        >= 0.95
    )


def test_single_ticker_has_no_neighbours(spark):
    assert neighbours.find_nearest_neighbours(
        make_returns(spark, generate_sector_returns(1, 1, 150))
    ).isEmpty()


@pytest.mark.parametrize(
    "step",
    [
        lambda cell: neighbours._search_cell(cell, 5),
        lambda cell: neighbours._compute_sketches(
            cell["days"].chunk(0), cell["values"].chunk(0)
        ),
    ],
    ids=["search", "sketch"],
)
def test_neighbour_task_allocates_at_most_one_copy_of_series(step):
    values = np.random.default_rng(0).normal(size=(500, 4000))
    days = [np.arange(4000, dtype=np.int32)] * 500
    cell = pa.table(
        {"ticker": [f"T{n}" for n in range(500)], "days": days, "values": list(values)}
    )
    tracemalloc.start()
    try:
        step(cell)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * values.nbytes
