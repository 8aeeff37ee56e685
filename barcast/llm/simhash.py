"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.corpus import (
    ROW_KEY,
    doc_id,
    filter_by_row_keys,
    row_key_columns,
    text_bytes,
)
from barcast.llm.hamming import find_hamming_components
from barcast.llm.ragged import Ragged, concat_ranges
from barcast.llm.tasks import Batches, map_batches, split_batches_by_bytes
from barcast.llm.words import SPACE, ascii_lowercase, split_words
from barcast.operators.skew import join_lookup
from barcast.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
BATCH_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the hex `fingerprint` and `component_id` for every row.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    labelled with its smallest id (null if all its ids are null). Texts with no words have a zero
    fingerprint, which is linked like any other. Linking depends only on the text; ids are used only
    as component labels.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return components.select("doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, including rows tied on that id."""
    components = _assign_components(docs, shingle_words, max_distance)
    return filter_by_row_keys(
        docs, components.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def compute_simhashes(texts: Ragged, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its word shingle hashes.

    ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle.
    """
    words, text_bounds = split_words(ascii_lowercase(texts))
    word_counts = np.diff(text_bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    start = text_bounds[text_idx] + concat_ranges(shingle_counts)
    stop = np.minimum(start + shingle_words, text_bounds[text_idx + 1])

    chars, word_starts = words.each_with(SPACE)
    buffer = chars.tobytes()
    spans = zip(memoryview(word_starts[start]), memoryview(word_starts[stop] - 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(buffer[lo:hi], HASH_SEED) for lo, hi in spans), "<u8", len(text_idx)
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(shingle_counts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            *keys, texts = batch.columns
            yield *keys, compute_simhashes(Ragged.of_bytes(texts), shingle_words)

    schema = "doc_id long, row_id long, row_hash long, fingerprint long"
    hashed = map_batches(
        docs.select(doc_id(), *row_key_columns(), text_bytes()), hash_batches, schema
    )
    hashed = materialize(hashed)
    roots = find_hamming_components(hashed.select("fingerprint"), max_distance)
    root = F.coalesce("root", "fingerprint").alias("root")
    with_roots = hashed.join(roots, "fingerprint", "left").select(
        "doc_id", *ROW_KEY, "fingerprint", root
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(with_roots, component_ids, ["root"])
