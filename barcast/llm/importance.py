"""Select high-quality text by importance resampling.

Two generative models over hashed n-grams are fitted, one on the target text and one on the raw
corpus. A document's importance weight is its likelihood ratio under the two. Taking the top k by
log weight plus Gumbel noise gives a weighted sample without replacement. See Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023).

N-grams that are much more frequent in the corpus than in the targets get low weights. Both models
are therefore fitted after exact and near deduplication, so that a heavily duplicated text is not
penalised for its duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.corpus import (
    ROW_KEY,
    doc_id,
    filter_by_row_keys,
    row_key_columns,
    text_bytes,
    with_serial_ids,
)
from barcast.llm.minhash import select_representatives
from barcast.llm.ragged import Ragged
from barcast.llm.tasks import Batches, map_batches, split_batches_by_bytes, sum_arrays
from barcast.llm.words import HASH_MULTIPLIER, lag_within_text, split_words
from barcast.operators.ranking import with_row_position

BUCKET_BITS = 12
NGRAM_KINDS = 3
NUM_FEATURES = NGRAM_KINDS << BUCKET_BITS
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for weighting and sampling documents.

    Attributes:
        size: sample size; defaults to the number of documents that reach `min_log_ratio`.
        min_log_ratio: minimum mean log ratio per word for a text to count as similar to the target.
        example_words: word count that every log weight is normalised to, which removes length
            bias. Lower values make the sample more random.
        max_target_docs: maximum number of randomly sampled targets used to fit the target model.
        seed: random seed for target sampling and the Gumbel noise.
    """

    size: int | None = None
    min_log_ratio: float = -1.0
    example_words: float = 128
    max_target_docs: int = 100_000
    seed: int = 0


def importance_sample(
    docs: DataFrame, targets: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return `doc_id, n_words, log_weight, sample_rank` (1-based) and `kept` for every row.

    `targets` holds the `doc_id` of each target document; null ids are ignored. The models are
    fitted on deduplicated text, but every row is weighted and eligible for sampling. Without
    targets, all weights are one.

    Texts without words have a null rank and are never kept. The noise is a function of seed, id and
    text, so task retries are deterministic and duplicate rows get consecutive ranks.
    """
    sampled = _draw_sample(docs, targets, config)
    return sampled.select("doc_id", "n_words", "log_weight", "sample_rank", "kept")


def filter_by_importance(
    docs: DataFrame, targets: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the documents `importance_sample` keeps; duplicate rows stay if any one is sampled."""
    return filter_by_row_keys(docs, _draw_sample(docs, targets, config).filter("kept"))


def fit_log_ratios(
    docs: DataFrame, targets: DataFrame, config: SamplingConfig
) -> np.ndarray:
    """Return the log ratio of target to raw corpus probability for each hashed n-gram.

    Each group of exact or near duplicates is counted once, as a target if any member is a target.
    """
    target_ids = targets.select(doc_id()).dropna().distinct()
    max_docs = config.max_target_docs
    rand = _deterministic_uniform(config.seed, "doc_id")
    # Downsample first to bound the input to the single task that applies the limit.
    sampled_ids = (
        target_ids.filter(rand * target_ids.count() < 2 * max_docs)
        .orderBy(rand, "doc_id")
        .limit(max_docs)
    )
    labelled = docs.select(doc_id(), text_bytes()).join(
        F.broadcast(sampled_ids.withColumn("is_target", F.lit(True))), "doc_id", "left"
    )

    def count_features(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            features, bounds = hash_ngrams(Ragged.of_bytes(batch["text"]))
            is_target = np.repeat(np.array(batch["is_target"]), np.diff(bounds))
            feature_sets = (features, features[:, is_target])
            yield np.array(
                [np.bincount(x.ravel(), minlength=NUM_FEATURES) for x in feature_sets]
            )

    deduplicated = select_representatives(labelled, "is_target")
    raw_counts, target_counts = sum_arrays(
        deduplicated, count_features, (2, NUM_FEATURES)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    # Use the raw model as the target model's prior, so that sparse data gives ratios near one.
    return np.log(
        (target_counts / raw_probs + NUM_FEATURES)
        / (target_counts.sum() + NUM_FEATURES)
    )


def hash_ngrams(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features, indexed `[kind, word]`, and the word bounds of each text.

    The kinds are word unigrams, word bigrams and word-shape bigrams. Shapes capture signals that
    word hashing loses: capitalisation, punctuation, length and consecutive repeats of a word.
    """
    words, bounds = split_words(texts)
    encoded = words.to_binary().dictionary_encode()
    vocab = encoded.dictionary
    indices = encoded.indices.to_numpy()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab.to_pylist()), np.uint64)[
        indices
    ]

    is_repeat = hashes == lag_within_text(hashes, bounds)
    shapes = (
        _encode_word_shapes(Ragged.of_bytes(vocab))[indices] * np.uint64(2) + is_repeat
    )
    bigrams = [
        lag_within_text(values, bounds) * HASH_MULTIPLIER + values
        for values in (hashes, shapes)
    ]
    buckets = np.array([hashes, *bigrams]) * HASH_MULTIPLIER >> np.uint64(
        64 - BUCKET_BITS
    )
    return (
        buckets.astype(np.intp) + (np.arange(NGRAM_KINDS)[:, None] << BUCKET_BITS),
        bounds,
    )


def _encode_word_shapes(words: Ragged) -> np.ndarray:
    """Encode each word's length bucket and the classes of its first and last byte as an integer."""
    byte_class = np.arange(256)
    for first, last in ("az", "AZ", "09"):
        byte_class[ord(first) : ord(last) + 1] = ord(first)
    byte_class[0x80:] = ord("a")
    first_class, last_class = (
        byte_class[words.values[idx]]
        for idx in (words.bounds[:-1], words.bounds[1:] - 1)
    )
    return (np.frexp(words.lengths)[1] << 16 | first_class << 8 | last_class).astype(
        np.uint64
    )


def _deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash the columns and seed to a uniform pseudorandom value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12) + 0.5) / 2**52


def _draw_sample(
    docs: DataFrame, targets: DataFrame, config: SamplingConfig
) -> DataFrame:
    log_ratios = fit_log_ratios(docs, targets, config)

    def score_batches(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            *keys, texts = batch.columns
            features, bounds = hash_ngrams(Ragged.of_bytes(texts))
            word_scores = Ragged(log_ratios[features].sum(axis=0), bounds)
            yield *keys, word_scores.lengths, word_scores.sums() / np.maximum(
                word_scores.lengths, 1
            )

    schema = "doc_id long, row_id long, row_hash long, n_words long, log_ratio double"
    texts = docs.select(doc_id(), *row_key_columns(), text_bytes())
    scored = with_serial_ids(map_batches(texts, score_batches, schema))
    has_words = F.col("n_words") > 0
    sample_size = config.size
    if sample_size is None:
        sample_size = scored.filter(
            has_words & (F.col("log_ratio") >= config.min_log_ratio)
        ).count()

    log_weight = F.col("log_ratio") * config.example_words
    perturbed = log_weight - F.log(
        -F.log(_deterministic_uniform(config.seed, *ROW_KEY))
    )
    with_sort_key = scored.withColumn(
        "draw", F.when(has_words, -perturbed).otherwise(float("inf"))
    )
    rank = F.when(has_words, F.col("position") + 1)
    return with_row_position(
        with_sort_key, [], ["draw", *ROW_KEY, "serial"]
    ).withColumns(
        {
            "log_weight": log_weight,
            "sample_rank": rank,
            "kept": has_words & (rank <= sample_size),
        }
    )
