"""Test that packing preserves every token and uses no more sequences than best-fit decreasing."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.genetic import Island, plan_cost
from barcast.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    evolve_plan,
    pack_pieces,
)
from tests.building import table
from tests.llm.texts import make_edge_case_rows, to_multiset, documents, generate_text


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    return len(free_space)


def length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1).tolist()


def make_triplet_lengths(n_bins):
    """Yield lengths in triplets that each fill a bin of 1,000, a hard case for greedy packing."""
    rng = random.Random(0)
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        yield from (first, second, 1000 - first - second)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=80))
def test_every_plan_places_each_piece_once(lengths):
    plans = Island(length_histogram(lengths, 30), "seed").evolve([], children=15)
    for plan in plans:
        assert max(map(sum, plan)) <= 30
        assert sorted(
            n for pattern, count in plan.items() for n in pattern * count
        ) == sorted(lengths)
    assert plan_cost(plans[0])[0] <= best_fit_decreasing(lengths, 30)


def test_evolution_improves_on_initial_population(spark):
    lengths = list(make_triplet_lengths(100))
    demand = length_histogram(lengths, 1000)
    initial_plan = evolve_plan(spark, demand, islands=3, epochs=1, children=0, seed=0)
    evolved_plan = evolve_plan(spark, demand, islands=3, epochs=3, children=30, seed=0)
    assert plan_cost(evolved_plan) < plan_cost(initial_plan)
    assert plan_cost(evolved_plan)[0] <= 104 < 110 < best_fit_decreasing(lengths, 1000)


def test_plan_size_does_not_grow_with_corpus_size():
    demand = [0, *(10**9 + n for n in range(128))]
    best_plan = Island(demand, "seed").evolve([], children=10)[0]
    assert len(best_plan) <= 8 * 128
    assert plan_cost(best_plan)[0] < 1.001 * np.dot(demand, range(129)) / 128


def test_sequences_contain_every_token_without_gaps(spark, tokenizer, plain_ids):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_text(n, n % 17)) for n in range(120)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        spans = enumerate(zip(boundaries, boundaries[1:]))
        expected += [(doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in spans]
    packed = pack_pieces(
        split_into_pieces(documents(spark, rows), tokenizer, 2, 64), 64
    )
    sequences = defaultdict(bytes)
    for row in packed.orderBy("offset").collect():
        assert (
            len(sequences[row.sequence_id]) == 4 * row.offset <= 4 * (64 - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(expected)
    assert len(sequences) <= best_fit_decreasing([row[3] for row in expected], 64)
    assert (
        dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
        == sequences
    )


def test_extra_columns_are_preserved_or_overwritten(spark):
    schema = "doc_id long, piece int, length int, serial string, offset string"
    packed = pack_pieces(table(spark, schema, [(1, 0, 5, "mine", "old")]), 8, epochs=1)
    assert packed.select("serial", "sequence_id", "offset").first() == ("mine", 0, 0)


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(table(spark, "doc_id long, piece int, length int", [(1, 0, 9)]), 8)


def test_empty_input(spark, tokenizer):
    assert pack_pieces(
        split_into_pieces(documents(spark, []), tokenizer, 2), epochs=1
    ).isEmpty()
