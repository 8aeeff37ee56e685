"""Test substring deduplication against a brute-force count of every sliding window."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barcast.llm.corpus import row_key_columns, text_bytes
from barcast.llm.run_index import RunIndex
from barcast.llm.shards import assign_shards
from barcast.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.texts import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    encode_utf8,
)

DUPLICATE_HEAVY_CASES = [(1, 50), (9, 1), (13, 130), (16, 60), (21, 1 << 16)]


def expected_rows(rows, min_length):
    texts = [encode_utf8(text) for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                removed[i : i + min_length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False)).reshape(-1, 2).tolist()
        yield doc_id, len(text), tuple(map(tuple, spans)), bytes(
            itertools.compress(text, ~removed)
        )


def assert_matches_reference(spark, rows, min_length, **options):
    actual = find_duplicate_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.remaining) for r in actual
    ]
    assert to_multiset(actual) == to_multiset(expected_rows(rows, min_length))


def make_duplicate_heavy_rows(count):
    """Yield exact duplicates, near-duplicates and texts that embed a shared passage.

    One of the two shared passages is too short to count as a duplicate substring.
    """
    rng = random.Random(0)
    base_words = generate_text(0, 120).split()
    for n in range(count):
        edited_words = [
            word if rng.random() > 0.02 else generate_text(n, 1) for word in base_words
        ]
        passage = generate_text(-1, 60) if n % 2 else generate_text(-2, 33)
        text_with_passage = (
            f"{generate_text(n + 9, 25)} {passage} {generate_text(n + 999, 25)}"
        )
        texts = " ".join(base_words), " ".join(edited_words), text_with_passage
        yield from ((3 * n + i, text) for i, text in enumerate(texts))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([[1], [2], [511], [1, 2] * 9, [2] * 40]),
        min_size=1,
        max_size=12,
    )
)
def test_run_index_matches_naive_bwt(parts):
    text = [*itertools.chain(*parts), 0]
    positions = range(len(text))
    index = RunIndex.build(np.array(text))
    bwt = [text[i - 1] for i in sorted(positions, key=lambda i: text[i:])]
    assert np.repeat(index.symbols, index.lengths).tolist() == bwt
    assert len(index.symbols) == len(list(itertools.groupby(bwt)))
    suffixes = sorted(text[i:] for i in positions)
    max_lcp = [0] * len(text)
    for pair in itertools.pairwise(suffixes):
        for suffix in pair:
            max_lcp[-len(suffix)] = max(
                max_lcp[-len(suffix)], len(os.path.commonprefix(pair))
            )
    assert index.matching_statistics(np.array(text)).tolist() == max_lcp


def test_edge_case_rows_and_length_threshold_boundary(spark):
    rng = random.Random(0)
    at_threshold, too_short, split_text = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (200, 199, 300)
    )
    long_text = make_edge_case_rows()[-1][1]
    extra_texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"1{too_short}2",
        f"3{too_short}4",
    ]
    extra_texts += [split_text, split_text[:150], split_text[150:]]
    extra_texts += [
        "z" * 200,
        "y" * 201,
        "xw" * 101,
        long_text[7000:26_000],
        long_text[-300:],
    ]
    assert_matches_reference(
        spark, [*make_edge_case_rows(), *enumerate(extra_texts, start=20)], 200
    )


@pytest.mark.parametrize(("size", "anchor_bytes"), DUPLICATE_HEAVY_CASES)
def test_random_two_letter_texts_match_reference(spark, size, anchor_bytes):
    rng = random.Random(size)
    texts = ["".join(rng.choices("aab", k=rng.randrange(90))) for _ in range(60)]
    assert_matches_reference(
        spark, list(enumerate([*texts, "c"])), size, anchor_bytes=anchor_bytes
    )


def test_splitting_skewed_anchors_finds_all_duplicates(spark):
    assert_matches_reference(
        spark, list(make_duplicate_heavy_rows(60)), 200, anchor_bytes=2000
    )


def test_shards_stay_balanced_on_skewed_input(spark):
    texts = documents(spark, make_duplicate_heavy_rows(600)).select(
        *row_key_columns(), text_bytes()
    )
    sizes = (
        assign_shards(texts, 200, 8000)
        .groupBy("shard")
        .agg(F.sum(F.length("text")))
        .collect()
    )
    assert max(size for _, size in sizes) < 0.03 * sum(size for _, size in sizes)


def test_shards_receive_at_most_two_copies_of_a_duplicate_row(spark):
    repeated_text = generate_text(7, 100)
    rows = [(1, repeated_text)] * 300 + [
        (1, generate_text(8, 100)),
        (2, f"<{repeated_text[:250]}>"),
    ]
    rows += [(None, generate_text(n, 80)) for n in range(10, 14)] + [(3, "short")] * 3
    assert_matches_reference(spark, rows, 200)
    shards = assign_shards(
        documents(spark, rows).select(*row_key_columns(), text_bytes()), 200
    )
    assert shards.groupBy(shards.columns).count().agg(F.max("count")).first()[0] == 2


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared = "x".join(map(str, range(99)))
    rows = [
        (1, f"aé{shared}éb"),
        (2, f"cũ{shared}èd"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "e"),
    ]
    docs = documents(spark, rows)
    expected = documents(spark, [(1, "ab"), (2, "cd"), *rows[3:]])
    assert remove_duplicate_substrings(docs).columns == docs.columns
    assert to_multiset(remove_duplicate_substrings(docs)) == to_multiset(expected)


def test_empty_input(spark):
    assert find_duplicate_substrings(documents(spark, [])).isEmpty()
