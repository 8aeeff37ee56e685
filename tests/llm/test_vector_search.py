"""Tests for bit-sliced vector search against a brute-force ranking of inner products."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import bit_slices
from barcast.llm.vector_search import build_index, quantise, search
from tests.building import INF, NAN, table
from tests.llm.texts import to_multiset, with_conflicting_columns

INVALID_VECTORS = [
    *enumerate([None, [1.0, None], [NAN], [-INF], [1e30]], start=900),
    (None, [1.0]),
]


def make_quantised_vectors(spark, rows):
    rows = table(spark, "vec_id long, embedding array<double>", rows).repartition(2)
    return quantise(with_conflicting_columns(rows))


def expected_rows(rows, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in dict(sorted(vectors)).items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


@settings(deadline=None, database=None)
@given(st.integers(0, 999), st.integers(1, 140), st.integers(0, 12), st.integers(1, 9))
def test_bit_sliced_top_k_matches_brute_force(seed, num_rows, num_bits, k):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**num_bits, (num_rows, 5))
    weights = rng.integers(-(num_bits**2), num_bits + 1, (4, 5))
    operands = bit_slices.append_complements(bit_slices.slice_attributes(values))
    sums, offsets = bit_slices.compute_weighted_sums(operands, weights)
    all_rows_mask = bit_slices.to_bitmaps(np.ones((4, num_rows), bool))
    query_idx, row_idx, top_sums = bit_slices.select_top_k(sums, all_rows_mask, k)
    scores = weights @ values.T
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    expected = [(q, r, scores[q, r]) for q in range(4) for r in top_k[q]]
    assert to_multiset(
        zip(query_idx, row_idx, top_sums - offsets[query_idx])
    ) == to_multiset(expected)


def test_search_is_exact_across_blocks_with_ties_and_edge_case_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, rng.normal(0, 0.2, 6).tolist() if n % 3 else [0.25] * 6)
        for n in range(-20, 200)
    ]
    rows += [
        (300, []),
        (301, [0.0] * 6),
        (302, [-0.001]),
        (303, [0.3] * 9),
        (304, [-4e6, 4e6]),
    ]
    rows += [rows[4], (rows[5][0], [0.9] * 6), (305, [4e6, 4e6, -5e6])]
    vectors = make_quantised_vectors(spark, rows + INVALID_VECTORS)
    actual = search(build_index(vectors, block_rows=70), vectors, 5, block_queries=90)
    assert to_multiset(actual) == to_multiset(expected_rows(rows, 5))


def test_search_handles_fewer_than_k_rows(spark):
    rows = [(1, [0.5]), (2, [-0.5])]
    vectors = make_quantised_vectors(spark, rows)
    assert to_multiset(search(build_index(vectors), vectors, 5)) == to_multiset(
        expected_rows(rows, 5)
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(1, [0.5])]])
def test_search_returns_empty_without_valid_neighbours(spark, rows):
    assert search(
        build_index(make_quantised_vectors(spark, rows)),
        make_quantised_vectors(spark, rows),
        5,
    ).isEmpty()
