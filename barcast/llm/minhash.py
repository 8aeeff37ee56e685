"""Exact and near deduplication with MinHash LSH banding (Broder, 1997).

Two texts whose word shingles have Jaccard similarity s collide in a given band with probability
s ** BAND_HASHES. A collision in at least one band is almost certain at s = 0.8 and rare at s = 0.2.
Unlike SimHash with a small Hamming distance, this also matches short texts with several edits.
"""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.corpus import text_bytes
from barcast.llm.ragged import Ragged
from barcast.llm.tasks import Batches, map_batches, split_batches_by_bytes
from barcast.llm.words import (
    HASH_MULTIPLIER,
    ascii_lowercase,
    lag_within_text,
    split_words,
)

SHINGLE_WORDS = 4
BANDS, BAND_HASHES = 16, 4
BATCH_BYTES = 1 << 20


def select_representatives(docs: DataFrame, priority_col: str) -> DataFrame:
    """Return `text` as bytes and `priority_col`, once per text that ranks first in all its buckets.

    Texts flagged in the boolean `priority_col` rank first and ties are broken by text hash, so the
    result does not depend on ids or duplicate counts. Texts that differ only in whitespace or ASCII
    case always collide. Map-side aggregation means that a duplicate group of any size shuffles only
    one row per task to each LSH bucket.
    """
    has_priority = F.coalesce(priority_col, F.lit(False))
    text_hash = F.shiftrightunsigned(F.xxhash64(text_bytes()), 1)
    ranked = docs.select(
        F.when(has_priority, -text_hash - 1).otherwise(text_hash).alias("rank"),
        text_bytes(),
    )

    def to_bands(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            band_keys = compute_band_keys(Ragged.of_bytes(batch["text"]))
            yield np.tile(batch["rank"].to_numpy(), BANDS), band_keys.ravel()

    banded = map_batches(ranked, to_bands, "rank long, band long")
    min_rank_counts = (
        banded.groupBy("band").agg(F.min("rank").alias("rank")).groupBy("rank").count()
    )
    representative_ranks = min_rank_counts.filter(F.col("count") == BANDS)
    # Spark would push a semi join below dropDuplicates, shuffling all duplicates to a single task.
    representatives = ranked.dropDuplicates(["rank"]).join(representative_ranks, "rank")
    return representatives.select("text", (F.col("rank") < 0).alias(priority_col))


def compute_band_keys(texts: Ragged) -> np.ndarray:
    """Return LSH keys indexed `[band, text]`. Each word ends a shingle, shorter at a text's start."""
    words, bounds = split_words(ascii_lowercase(texts))
    encoded = words.to_binary().dictionary_encode()
    vocab_hashes = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist())
    shingles = word_hashes = np.fromiter(vocab_hashes, np.uint64)[
        encoded.indices.to_numpy()
    ]
    for _ in range(SHINGLE_WORDS - 1):
        shingles = lag_within_text(shingles, bounds) * HASH_MULTIPLIER + word_hashes

    has_words = np.diff(bounds) > 0
    starts = bounds[:-1][has_words]
    band_keys = np.repeat(
        np.arange(BANDS, dtype=np.uint64)[:, None], len(has_words), axis=1
    )
    for band, hash_index in np.ndindex(BANDS, BAND_HASHES):
        permutation = np.uint64(xxhash.xxh3_64_intdigest(bytes([band, hash_index])) | 1)
        min_hashes = np.minimum.reduceat(shingles * permutation, starts)
        band_keys[band, has_words] = (
            band_keys[band, has_words] * HASH_MULTIPLIER + min_hashes
        )
    return band_keys.view(np.int64)
