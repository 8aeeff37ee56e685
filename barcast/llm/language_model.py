"""A hidden Markov language model over the full vocabulary of a corpus.

Tokens are ASCII-lowercased words, plus one end token after each text. Hidden states emit symbols:
each frequent token has a dedicated symbol, and the others are hashed to shared symbols by suffix.

    P(token | state) = P(symbol | state) * P(token | symbol)

The first factor has a fixed size and is fitted by Baum-Welch on counts summed across partitions.
The second is derived from the token counts, which stay in a DataFrame and can grow to any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.corpus import doc_id, text_bytes, with_serial_ids
from barcast.llm.hmm import Chain, expected_counts, log10_likelihoods
from barcast.llm.ragged import (
    Ragged,
    split_into_blocks,
    lengths_to_bounds,
    chunk_by_size,
)
from barcast.llm.tasks import (
    Batches,
    WorkerSingleton,
    map_batches,
    split_batches_by_bytes,
    sum_arrays,
)
from barcast.llm.words import ascii_lowercase, split_words
from barcast.scratch import materialize, scratch_scope

SPELLING_CLASSES = 1021
LEXICON_TOKENS = 1 << 18
MAX_LEXICON_TOKEN_BYTES = 48
MIN_SYMBOL_COUNT = 5
SYMBOL_TYPE = "<u2"
BATCH_BYTES = 4 << 20
SCORING_BATCH_BYTES = 8 << 20
TRAINING_BATCH_TOKENS = 1 << 18
SEGMENT_TOKENS = 256
SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has `token, count` per training token; the end token is empty."""

    counts: DataFrame
    lexicons: WorkerSingleton
    tokens_by_symbol: np.ndarray
    types_by_symbol: np.ndarray
    chain: Chain


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    iterations: int = 6,
    own_symbols: int = 16_000,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in `docs` and fit the HMM to all of them with Baum-Welch.

    Up to `own_symbols` tokens get a dedicated symbol. Texts are split into segments of
    `SEGMENT_TOKENS` to bound training memory without dropping tokens. Rows are not deduplicated.
    Empty input gives a model that is uniform over the symbols.
    """
    if own_symbols + SPELLING_CLASSES > np.iinfo(SYMBOL_TYPE).max:
        raise ValueError("Symbols must fit in 16 bits.")
    texts = docs.select(text_bytes())
    counts = materialize(_count_tokens(texts))
    frequent = _collect_frequent_tokens(counts)
    n_dedicated = min(
        own_symbols, int(np.count_nonzero(frequent[1] >= MIN_SYMBOL_COUNT))
    )
    lexicons = WorkerSingleton(docs.sparkSession, Lexicon, *frequent, n_dedicated)
    token_counts, type_counts = _count_by_symbol(
        counts, lexicons, n_dedicated + SPELLING_CLASSES
    )

    def to_symbols(batches: Batches) -> Iterator[tuple]:
        lexicon = lexicons.get()
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            words, bounds = _tokenize(batch["text"])
            yield (
                Ragged(
                    lexicon.symbols(words, lexicon.ranks(words)), bounds
                ).to_binary(),
            )

    unigram_probs = (token_counts + 1) / (token_counts + 1).sum()
    chain = _initialize_hmm(unigram_probs, states, seed)
    with scratch_scope():
        sequences = materialize(map_batches(texts, to_symbols, "symbols binary"))
        for _ in range(iterations):
            chain = _maximization_step(
                _expectation_step(sequences, chain), unigram_probs
            )
    return LanguageModel(counts, lexicons, token_counts, type_counts, chain)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, train_tokens, base_score, score` for every row.

    `score` is the log10 probability of the whole text under the HMM, and `base_score` is the same
    under a unigram model with add-one smoothing. `n_known` counts the tokens seen in training. A
    null or empty text is just the end token. Ids do not affect scores and may be null or duplicated.
    """
    lexicons, chain = model.lexicons, model.chain
    # Each shared symbol applies add-one smoothing over its training tokens and one unknown token.
    log_normalizers = np.log10(model.tokens_by_symbol + model.types_by_symbol + 1)

    def score_batches(batches: Batches) -> Iterator[tuple]:
        lexicon = lexicons.get()
        for batch in split_batches_by_bytes(batches, "text", SCORING_BATCH_BYTES):
            words, bounds = _tokenize(batch["text"])
            ranks = lexicon.ranks(words)
            symbols = lexicon.symbols(words, ranks)
            log_counts = lexicon.log_counts[ranks]
            token_log_probs = np.where(
                ranks < lexicon.own, 0, log_counts - log_normalizers[symbols]
            )
            score = log10_likelihoods(chain, Ragged(symbols, bounds))
            score += Ragged(token_log_probs, bounds).sums()
            is_rare = ranks == len(lexicon.tokens)
            rare_tokens = Ragged(
                words.to_binary().filter(is_rare), lengths_to_bounds(is_rare)[bounds]
            ).to_lists()
            yield batch["doc_id"], np.diff(bounds), Ragged(
                log_counts, bounds
            ).sums(), score, rare_tokens

    schema = "doc_id long, n_tokens long, log_counts double, score double, rare array<binary>"
    scored = with_serial_ids(
        map_batches(docs.select(doc_id(), text_bytes()), score_batches, schema)
    )

    # Tokens outside the lexicon were scored as unseen. Join the full count table to correct this.
    corrections = (
        scored.select("serial", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("serial")
        .agg(
            F.count("*").alias("seen"), F.sum(F.log10(F.col("count") + 1)).alias("gain")
        )
    )
    train_tokens = int(model.tokens_by_symbol.sum())
    vocab_size = int(model.types_by_symbol.sum())
    gain = F.coalesce("gain", F.lit(0.0))
    n_tokens = F.col("n_tokens")
    base_score = (
        F.col("log_counts")
        + gain
        - n_tokens * F.log10(F.lit(train_tokens + vocab_size + 1))
    )
    corrected = scored.withColumn("n_rare", F.size("rare")).join(
        corrections, "serial", "left"
    )
    return corrected.select(
        "doc_id",
        "n_tokens",
        (n_tokens - F.col("n_rare") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )


class Lexicon:
    """The most frequent tokens, by descending count. The first `own` have dedicated symbols."""

    def __init__(self, tokens: pa.Array, counts: np.ndarray, n_dedicated: int):
        self.tokens, self.own = tokens, n_dedicated
        self.log_counts = np.log10(np.append(counts, 0) + 1)

    def ranks(self, words: Ragged) -> np.ndarray:
        """Return each word's index in the lexicon, or `len(self.tokens)` if it is missing."""
        return (
            pc.index_in(words.to_binary(), self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )

    def symbols(self, words: Ragged, ranks: np.ndarray) -> np.ndarray:
        """Map words to symbols. Shared symbols hash the suffix, a cue to language and word form."""
        symbols = ranks.astype(SYMBOL_TYPE)
        shared_indices = np.flatnonzero(ranks >= self.own)
        starts = words.bounds[shared_indices]
        stops = words.bounds[shared_indices + 1]
        suffix_hash = np.zeros(len(shared_indices), np.int64)
        for offset in (1, 2, 3):
            in_word = stops - offset >= starts
            suffix_hash[in_word] = (
                suffix_hash[in_word] * 257 + words.values[stops[in_word] - offset]
            )
        symbols[shared_indices] = self.own + suffix_hash % SPELLING_CLASSES
        return symbols


def _tokenize(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the tokens of all texts, including end tokens, and the token bounds of each text."""
    words, text_bounds = split_words(ascii_lowercase(Ragged.of_bytes(texts)))
    token_bounds = np.insert(
        words.bounds, text_bounds[1:], words.bounds[text_bounds[1:]]
    )
    return Ragged(words.values, token_bounds), text_bounds + np.arange(len(text_bounds))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches, "text", SCORING_BATCH_BYTES):
            yield _tokenize(batch["text"])[0].to_binary().value_counts().flatten()

    partial_counts = map_batches(texts, count_per_batch, "token binary, count long")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _collect_frequent_tokens(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect at most `LEXICON_TOKENS` short tokens and their counts, most frequent first."""
    short_tokens = counts.filter(F.length("token") <= MAX_LEXICON_TOKEN_BYTES)
    histogram = short_tokens.groupBy("count").agg(F.count("*").alias("types"))
    histogram = histogram.orderBy(F.desc("count")).limit(LEXICON_TOKENS).toArrow()
    exceeds_limit = np.cumsum(histogram["types"].to_numpy()) > LEXICON_TOKENS
    cutoff = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    frequent = short_tokens.filter(F.col("count") > cutoff).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    return (
        frequent["token"].cast(pa.binary()).combine_chunks(),
        frequent["count"].to_numpy(),
    )


def _count_by_symbol(
    counts: DataFrame, lexicons: WorkerSingleton, size: int
) -> np.ndarray:
    """Return the total and distinct number of training tokens that map to each symbol."""

    def count_per_batch(batches: Batches) -> Iterator[np.ndarray]:
        lexicon = lexicons.get()
        dedicated_lexicon = Lexicon(
            lexicon.tokens[: lexicon.own], np.zeros(lexicon.own), lexicon.own
        )
        for batch in batches:
            words = Ragged.of_bytes(batch["token"])
            symbols = dedicated_lexicon.symbols(words, dedicated_lexicon.ranks(words))
            weights = (batch["count"].to_numpy(), None)
            yield np.array([np.bincount(symbols, w, size) for w in weights])

    return sum_arrays(counts, count_per_batch, (2, size))


def _initialize_hmm(unigram_probs: np.ndarray, states: int, seed: int) -> Chain:
    """Create an HMM with sticky transitions and randomly perturbed unigram emissions."""
    noise = np.random.default_rng(seed).lognormal(size=(states, len(unigram_probs)))
    transition = (
        SELF_TRANSITION_PROB * np.eye(states) + (1 - SELF_TRANSITION_PROB) / states
    )
    return Chain(
        np.full(states, 1 / states), transition, _normalize(unigram_probs * noise)
    )


def _expectation_step(sequences: DataFrame, chain: Chain) -> Chain:
    params = chain.to_table().astype(np.float32)

    def compute_expected_counts(batches: Batches) -> Iterator[np.ndarray]:
        current_chain = Chain.from_table(params)
        for batch in batches:
            symbols, bounds = Ragged.of_packed(batch["symbols"], SYMBOL_TYPE)
            segments = Ragged(symbols, split_into_blocks(bounds, SEGMENT_TOKENS))
            for start, stop in chunk_by_size(segments.lengths, TRAINING_BATCH_TOKENS):
                yield expected_counts(
                    current_chain, segments.part(start, stop)
                ).to_table()

    return Chain.from_table(
        sum_arrays(sequences, compute_expected_counts, params.shape)
    )


def _maximization_step(counts: Chain, unigram_probs: np.ndarray) -> Chain:
    """Re-estimate the HMM, smoothing so that no transition or emission has zero probability."""
    emission = counts.emission + unigram_probs * len(unigram_probs) / len(
        counts.initial
    )
    return Chain(
        *map(_normalize, (counts.initial + 1, counts.transition + 1, emission))
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
