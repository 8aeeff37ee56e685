"""Test SimHash connected components against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from barcast.llm import hamming
from barcast.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.building import table
from tests.llm.texts import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    encode_utf8,
)

ROWS = [
    *make_edge_case_rows(),
    *(
        (100 + n, f"{generate_text(n % 5, 400)} {generate_text(n, n)}")
        for n in range(40)
    ),
]


def reference_fingerprint(text, shingle_size=4):
    words = encode_utf8(text).lower().split()
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = []
    for fp in set(fingerprints):
        neighbours = {
            other
            for other in fingerprints
            if ((fp ^ other) % 2**64).bit_count() <= max_distance
        }
        adjacent = [component for component in components if component & neighbours]
        components = [c for c in components if c not in adjacent] + [
            {fp}.union(*adjacent)
        ]
    return {member: component for component in components for member in component}


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components([fp for _, fp in fingerprints], 4)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


def test_fingerprints_and_components_match_reference(spark):
    expected = list(expected_rows(ROWS))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert to_multiset(find_near_duplicates(documents(spark, ROWS))) == to_multiset(
        expected
    )


def test_keeps_smallest_id_per_component(spark):
    docs = documents(spark, ROWS)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        r[:1] for r in expected_rows(ROWS) if r[0] == r[2]
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 1000), (4, 16), (3, 1000), (7, 1000)]
)
def test_components_match_reference_for_chains_and_dense_clusters(
    spark, monkeypatch, distance, tile_rows
):
    monkeypatch.setattr(hamming, "LINKS_PER_TASK", 50 * tile_rows)
    rng = random.Random(distance)

    def random_bitmask(n_bits, positions=range(64)):
        return sum(1 << bit for bit in rng.sample(positions, n_bits))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(250):
        fingerprints.append(
            fingerprints[-1] ^ random_bitmask(distance + (rng.random() < 0.1))
        )
    fingerprints += [
        fingerprints[0] ^ random_bitmask(rng.randint(1, 9), range(30, 64))
        for _ in range(150)
    ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = table(spark, "fingerprint long", zip(signed))
    components = reference_components(signed, distance)
    expected = [
        (fp, min(component))
        for fp, component in components.items()
        if fp != min(component)
    ]
    assert to_multiset(
        hamming.find_hamming_components(df, distance, tile_rows)
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
