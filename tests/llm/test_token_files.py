"""Tests for Huffman-coded token files: code optimality and lossless round trips."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.huffman import HuffmanCode, compute_code_lengths
from barcast.llm.ragged import Ragged, lengths_to_bounds
from barcast.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import make_edge_case_rows, to_multiset, documents, generate_text

ROWS = [*make_edge_case_rows(), *((500 - n, generate_text(n, n)) for n in range(100))]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=7), st.integers(3, 6))
def test_length_limited_code_is_optimal(counts, max_bits):
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    feasible = (lengths for lengths in candidates if sum(2.0**-n for n in lengths) <= 1)
    min_cost = min(
        np.dot(lengths, sorted(counts, reverse=True)) for lengths in feasible
    )
    unused_length, *lengths = compute_code_lengths(
        np.array([0, *counts]), max_bits
    ).tolist()
    assert unused_length == 0 and max(lengths) <= max_bits
    assert sum(2.0**-n for n in lengths) == 1
    assert np.dot(lengths, counts) == min_cost


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8))
    encoded, _ = code.encode(Ragged(np.arange(4), lengths_to_bounds([4])), 9)
    assert encoded.values.tolist() == [0b10_0_110_11, 0b1_0000000]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=40), min_size=1, max_size=5
    ),
    st.sampled_from([6, 11, 25]),
    st.integers(1, 9),
)
def test_blocks_decode_independently(sequences, max_bits, block_size):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    ids = Ragged(
        np.concatenate(sequences), lengths_to_bounds(list(map(len, sequences)))
    )
    encoded, checkpoints = code.encode(ids, block_size)
    for n, sequence in enumerate(sequences):
        data = encoded.part(n, n + 1).values.tobytes()
        offsets = checkpoints.part(n, n + 1).values
        for block, offset in zip(
            itertools.batched(sequence, block_size), offsets, strict=True
        ):
            assert (
                tuple(code.decode(data, np.array([offset]), np.array([len(block)])))
                == block
            )


def test_rejects_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError, match="cannot"):
        compute_code_lengths(np.ones(9), 3)


@pytest.mark.parametrize(
    "rows", [ROWS, [(1, None), (2, "")], []], ids=["mixed", "blank", "none"]
)
def test_documents_round_trip_in_order(spark, tokenizer, plain_ids, tmp_path, rows):
    docs = documents(spark, rows)
    write_token_files(docs, str(tmp_path), tokenizer, 0, block_ids=50, file_bytes=4000)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (n, np.array([*plain_ids(text), 0], "<u4").tobytes()) for n, text in rows
    ]
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [
        row.doc_id for row in docs.orderBy("doc_id").collect()
    ]
    assert [row.start for row in actual] == lengths_to_bounds(
        [r.n_tokens for r in actual]
    )[:-1].tolist()
    assert all(len(row.ids) == 4 * row.n_tokens for row in actual)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer, 0)


def test_duplicate_rows_are_spread_across_write_tasks(
    spark, tokenizer, tmp_path, unmerged_tasks
):
    rows = [(50, generate_text(0, 20))] * 600 + [
        (n, generate_text(n, 20)) for n in range(200)
    ]
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer, 0)
    manifest = spark.read.parquet(f"{tmp_path}/manifest").collect()
    assert max(entry.documents for entry in manifest) < len(rows) / 4
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(n for n, _ in rows)
