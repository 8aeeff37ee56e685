"""Test exact deduplication against a pure-Python group-by."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from barcast.llm.quotient_filter import QuotientFilter
from tests.llm.texts import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    encode_utf8,
)

ROWS = [
    *make_edge_case_rows(),
    *((100 + n, generate_text(n % 40 * (n % 3 > 0), 5)) for n in range(300)),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[encode_utf8(text).lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(text).hexdigest()
        yield from (
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in ids
        )


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 3, 9, 56]))
def test_quotient_filter_merge_is_lossless(data, bits):
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 2**40), min_size=1
    )
    parts = data.draw(st.lists(multiset, min_size=1, max_size=4))
    serialized = [
        QuotientFilter.build(*np.array(sorted(p.items())).T, bits).to_bytes()
        for p in parts
    ]
    merged = QuotientFilter.merge(
        [QuotientFilter.from_bytes(blob) for blob in serialized]
    )
    assert list(zip(*merged.entries())) == sorted(
        sum(map(Counter, parts), Counter()).items()
    )


def test_quotient_filter_stores_only_remainders():
    fingerprints = np.unique(np.random.default_rng(0).integers(0, 2**24, 14_000))
    quotient_filter = QuotientFilter.build(fingerprints, np.ones_like(fingerprints), 24)
    assert len(quotient_filter.to_bytes()) < 2 * len(fingerprints)


@pytest.mark.parametrize("fingerprint_bits", [60, 5])
def test_groups_are_exact_even_when_fingerprints_collide(spark, fingerprint_bits):
    actual = find_exact_duplicates(documents(spark, ROWS), fingerprint_bits)
    assert to_multiset(actual) == to_multiset(expected_groups(ROWS))


def test_drop_duplicates_keeps_one_original_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    representatives = {
        (keep_id, digest) for _, keep_id, _, _, digest in expected_groups(ROWS)
    }
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        (keep_id,) for keep_id, _ in representatives
    )
    assert set(to_multiset(deduped.select("doc_id", "text"))) <= set(ROWS)


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
