"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

A byte-level vocabulary represents every byte as one printable character. The library maps bytes to
those characters before applying merges; decoding here inverts that mapping.
"""

import base64
import json
import os
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from barcast.llm.corpus import doc_id
from barcast.llm.ragged import Ragged, lengths_to_bounds, chunk_by_size
from barcast.llm.tasks import (
    Batches,
    WorkerSingleton,
    map_batches,
    split_batches_by_bytes,
)
from barcast.llm.words import is_whitespace

BATCH_BYTES = 4 << 20
BATCH_IDS = 1 << 18
REMEMBERED_BYTES = 64 << 20
WORDS_PER_STRING, STRINGS_PER_CALL = 64, 16
ID_TYPE = "<i4"


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` and character offsets `starts`, `stops`.

    If a character is split across tokens, each token's offsets cover the whole character. Special
    tokens are neither added nor recognised. Null or empty text produces no tokens. `doc_id` is only
    passed through, so it may be null or duplicated. `round_trip` adds a `decoded` bytes column in
    the same pass, which avoids sending the token ids to Python a second time.
    """
    shared_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def encode_batches(batches: Batches) -> Iterator[tuple]:
        encoder = shared_encoder.get()
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            texts = Ragged.of_bytes(batch["text"])
            batch_ids = encoder.encode(texts)
            for start, stop in chunk_by_size(batch_ids.lengths, BATCH_IDS):
                ids = batch_ids.part(start, stop)
                offsets = encoder.character_offsets(texts.part(start, stop), ids)
                decoded = (
                    [encoder.decoder.decode(ids).to_binary()] if round_trip else []
                )
                yield batch["doc_id"][start:stop], *map(
                    Ragged.to_lists, (ids, *offsets)
                ), *decoded

    schema = "doc_id long, ids array<int>, starts array<int>, stops array<int>"
    schema += ", decoded binary" if round_trip else ""
    return map_batches(docs.select(doc_id(), valid_utf8_text()), encode_batches, schema)


def decode_bytes(spark: SparkSession, ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to bytes.

    A null array decodes to empty bytes, and a null or unknown id decodes to U+FFFD.
    """
    shared_decoder = WorkerSingleton(spark, Decoder, get_token_bytes(tokenizer))

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        tokens = Ragged(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_bounds(lengths)
        )
        chunks = (
            tokens.part(start, stop)
            for start, stop in chunk_by_size(lengths, BATCH_IDS)
        )
        return pa.concat_arrays(
            [shared_decoder.get().decode(c).to_binary() for c in chunks]
        )

    return decode(ids)


def decode_text(spark: SparkSession, ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to a string.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are preserved.
    A character truncated at the start or end of the array becomes U+FFFD.
    """
    return F.make_valid_utf8(decode_bytes(spark, ids, tokenizer).cast("string"))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a byte-level BPE tokenizer from a tokenizers JSON file or a `.tiktoken` rank file."""
    if not path.endswith(".tiktoken"):
        return Tokenizer.from_file(path)
    alphabet = build_byte_alphabet()
    ranks = {
        "".join(alphabet[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    # tiktoken merges any two tokens whose concatenation is a token, lowest resulting rank first.
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer


def build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    latin1 = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1
    ]


def get_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes of every token, indexed by token id."""
    char_to_byte = {char: byte for byte, char in enumerate(build_byte_alphabet())}
    special_tokens = tokenizer.get_added_tokens_decoder()
    tokens = enumerate(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
    return [
        t.encode() if i in special_tokens else bytes(map(char_to_byte.get, t))
        for i, t in tokens
    ]


def valid_utf8_text() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty and malformed bytes as U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text")


def broadcast_encoder(spark: SparkSession, tokenizer: Tokenizer) -> WorkerSingleton:
    """Validate the tokenizer and return a per-worker `Encoder` for it.

    The vocabulary is broadcast, so executors do not need access to the tokenizer file.
    """
    tokenizer_json = tokenizer.to_str()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (config["normalizer"] or config["truncation"] or config["padding"])
        and all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that leave the text unchanged will do."
        )
    return WorkerSingleton(spark, Encoder, tokenizer_json)


class Decoder:
    """Decodes batches of token ids using an id-to-bytes lookup table."""

    def __init__(self, token_bytes: list[bytes]):
        self._unknown = len(token_bytes)
        self._spellings = pa.array([*token_bytes, "\N{REPLACEMENT CHARACTER}".encode()])

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each sequence of token ids to bytes."""
        is_known = (ids.values >= 0) & (ids.values < self._unknown)
        tokens = self._spellings.take(np.where(is_known, ids.values, self._unknown))
        data, token_bounds = Ragged.of_bytes(tokens)
        return Ragged(data, token_bounds[ids.bounds])


class Encoder:
    """Encodes batches of texts with a word cache, calling the tokenizer only on cache misses.

    The pre-tokenizer regex never joins whitespace to a preceding non-whitespace character, or a
    non-letter to a preceding letter. Splitting text at those boundaries therefore gives the same
    token ids, and most of the resulting words are cache hits.
    """

    def __init__(self, tokenizer_json: str):
        # Disable the library's thread pool because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        vocab = get_token_bytes(self._tokenizer)
        self.decoder = Decoder(vocab)
        self._sizes = np.fromiter(map(len, vocab), np.int32)
        multibyte_spaces = (
            c.encode() for c in map(chr, range(0x80, 0x10000)) if c.isspace()
        )
        self._ends_wide_space = np.zeros((256, 256), bool)
        for space in multibyte_spaces:
            self._ends_wide_space[space[-2], space[-1]] = True
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text to token ids. The texts must be valid UTF-8."""
        is_boundary = self._safe_cuts(texts.values)
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, word_bounds).to_binary().dictionary_encode()
        ids = Ragged.of_packed(
            self._look_up(words.dictionary).take(words.indices), ID_TYPE
        )
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(word_bounds, texts.bounds)]
        )

    def character_offsets(self, texts: Ragged, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Return the start and stop character offsets of each token within its text."""
        cum_chars = np.zeros(len(texts.values) + 1, np.int32)
        np.cumsum(texts.values & 0xC0 != 0x80, out=cum_chars[1:])
        token_bounds = lengths_to_bounds(self._sizes[ids.values])
        base = np.repeat(cum_chars[texts.bounds[:-1]], ids.lengths)
        starts = cum_chars[1:][token_bounds[:-1]] - 1 - base
        return Ragged(starts, ids.bounds), Ragged(
            cum_chars[token_bounds[1:]] - base, ids.bounds
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets 0 to `len(data)` marking those no regex match spans."""
        is_space = is_whitespace(data)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_word_end = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[1:-1] = is_word_end | is_space[1:] & ~is_space[:-1]
        after_mb = np.flatnonzero(is_space[2:] & (data[1:-1] >= 0x80)) + 2
        is_boundary[after_mb] = ~self._ends_wide_space[
            data[after_mb - 2], data[after_mb - 1]
        ]
        return is_boundary

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding and caching any misses."""
        while self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        hits = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            new_ids = self._ask_library(Ragged.of_bytes(new_words)).to_binary()
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                pa.concat_arrays([self._word_ids, new_ids]),
            )
        return self._word_ids.take(cache_idx)

    def _ask_library(self, words: Ragged) -> Ragged:
        """Tokenize each word. Adjacent words that cannot merge are passed as a single string."""
        starts = words.bounds[:-1]
        is_split = ~self._safe_cuts(words.values)[starts]
        is_split[::WORDS_PER_STRING] = True
        strings = Ragged(
            words.values, np.append(starts[is_split], len(words.values))
        ).to_binary()
        token_ids: list[int] = []
        for batch in batched(strings.cast(pa.string()).to_pylist(), STRINGS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                token_ids += encoding.ids
        ids = np.array(token_ids, ID_TYPE)
        return Ragged(
            ids, np.searchsorted(lengths_to_bounds(self._sizes[ids]), words.bounds)
        )
