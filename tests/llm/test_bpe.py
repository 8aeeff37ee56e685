"""Test byte-level BPE against tiktoken and the tokenizer library without the word cache."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barcast.llm import bpe
from barcast.llm.inputs import RANKS_FILE, resolve_tokenizer
from barcast.llm.ragged import Ragged
from tests.building import table
from tests.llm.texts import make_edge_case_rows, to_multiset, documents, generate_text

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = (
    " \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000'stelA1.@[éà日🙂"
)


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    lines = Path(os.environ["TOKENIZER_DIR"], request.param).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        bpe.Encoder(resolve_tokenizer(request.param).to_str()),
        reference.encode_ordinary,
    )


def encode(encoder, texts):
    return (
        encoder.encode(Ragged.of_bytes(pa.array(texts, pa.string())))
        .to_lists()
        .to_pylist()
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=6))
def test_encoding_matches_tiktoken(encoders, texts):
    encoder, reference_encode = encoders
    assert encode(encoder, texts) == list(map(reference_encode, texts))


def test_word_cache_eviction_does_not_change_output(encoders, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 2000)
    encoder, reference_encode = encoders
    for seed in range(5):
        assert encode(encoder, [generate_text(seed, 300)]) == [
            reference_encode(generate_text(seed, 300))
        ]


def test_ids_offsets_and_round_trip(spark, tokenizer):
    reference_tokenizer = resolve_tokenizer()
    reference_tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in make_edge_case_rows():
        encoding = reference_tokenizer.encode(text or "", add_special_tokens=False)
        expected.append(
            (doc_id, tuple(encoding.ids), tuple(encoding.offsets), text or "")
        )
    encoded = bpe.encode_texts(
        documents(spark, make_edge_case_rows()), tokenizer, round_trip=True
    )
    rows = encoded.withColumn(
        "text", bpe.decode_text(spark, F.col("ids"), tokenizer)
    ).collect()
    actual = [
        (r.doc_id, tuple(r.ids), tuple(zip(r.starts, r.stops)), r.text) for r in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert all(row.decoded == row.text.encode() for row in rows)


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_char(
    spark, tokenizer, plain_ids
):
    ids = plain_ids("a🙂")
    cases = [ids, ids[:-1], [ids[0], None, -1, 10**6], [], None]
    ids_df = table(spark, "ids array<int>", zip(cases))
    decoded = ids_df.select(bpe.decode_text(spark, F.col("ids"), tokenizer)).collect()
    assert [row[0] for row in decoded] == ["a🙂", "a\ufffd", "a" + "\ufffd" * 3, "", ""]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(documents(spark, []), resolve_tokenizer("word_bpe_49k.json"))


def test_empty_input(spark, tokenizer):
    assert bpe.encode_texts(documents(spark, []), tokenizer).isEmpty()
