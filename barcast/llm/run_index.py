"""Run-length index (r-index): a run-length encoded BWT with suffix samples at run boundaries.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in
BWT-Runs Bounded Space" (2020), and Kärkkäinen et al., "Permuted Longest-Common-Prefix
Array" (2009).
"""

from typing import NamedTuple

import numpy as np

from barcast.llm.ragged import Ragged, find_run_bounds

SYMBOL_BITS = 9
SYMBOLS_PER_WORD = 7
FIRST_SEPARATOR = 257
NUM_SEPARATORS = 251


class RunIndex(NamedTuple):
    """The symbol, length, and first and last suffix of each Burrows-Wheeler transform (BWT) run."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> "RunIndex":
        """Build the index for a text of 9-bit symbols terminated by a unique zero sentinel."""
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        runs = find_run_bounds(bwt)
        return cls(
            bwt[runs[:-1]], np.diff(runs), suffixes[runs[:-1]], suffixes[runs[1:] - 1]
        )

    def matching_statistics(self, text: np.ndarray) -> np.ndarray:
        """Return, for each position of the indexed text, the length of its longest match elsewhere.

        The longest match is always with an adjacent suffix in the suffix array. Within a run,
        adjacent suffixes are preceded by the same symbol, so their match continues the one at the
        previous position. Only the sampled pairs at run boundaries start new matches, and a single
        pass over the text propagates those forward.
        """
        previous = self.last_suffixes[:-1]
        following = self.first_suffixes[1:]
        lcp = _common_prefix_lengths(_words(text), previous, following)
        positions = np.arange(len(text))
        match_ends = positions.copy()
        match_ends[previous] += lcp
        match_ends[following] = np.maximum(match_ends[following], following + lcp)
        return np.maximum.accumulate(match_ends) - positions


def find_long_matches(
    texts: Ragged, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(text index, start, stop)` spans covering all repeated `min_length` substrings."""
    num_texts = len(texts.lengths)
    # Vary the separators so that matches do not extend across a series of identical texts.
    separators = FIRST_SEPARATOR + np.arange(num_texts) % NUM_SEPARATORS
    separators[-1] = 0
    joined = Ragged(texts.values + np.int16(1), texts.bounds).each_with(separators)
    match_lengths = RunIndex.build(joined.values).matching_statistics(joined.values)
    to_separator = np.repeat(joined.bounds[1:] - 1, joined.lengths) - np.arange(
        len(match_lengths)
    )
    is_long = np.minimum(match_lengths, to_separator) >= min_length
    starts, stops = np.flatnonzero(np.diff(is_long, prepend=False)).reshape(-1, 2).T
    text_idx = np.searchsorted(joined.bounds, starts, "right") - 1
    return (
        text_idx,
        starts - joined.bounds[text_idx],
        stops + min_length - 1 - joined.bounds[text_idx],
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    keys = _words(text)
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    tied = suffixes.copy()
    rows = np.arange(len(text))
    ranks = np.empty(len(text), np.int32)
    prefix_length = SYMBOLS_PER_WORD
    while True:
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        ranks[tied] = group_ranks
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(unresolved):
            suffixes[ranks] = np.arange(len(text))
            return suffixes
        tied, rows = tied[unresolved], rows[unresolved]
        keys = group_ranks[unresolved] << 32 | ranks[prefix_length:][tied]
        order = np.argsort(keys, kind="stable")
        keys, tied = keys[order], tied[order]
        prefix_length *= 2


def _words(text: np.ndarray) -> np.ndarray:
    """Pack the `SYMBOLS_PER_WORD` symbols from each position into an order-preserving integer."""
    words = np.zeros(len(text), np.int64)
    for offset in range(SYMBOLS_PER_WORD):
        words <<= SYMBOL_BITS
        words[: len(text[offset:])] |= text[offset:]
    return words


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, using doubling strides."""
    lcp = np.zeros(len(left), np.int64)
    active, stride = np.flatnonzero(words[left] == words[right]), 2
    while len(active):
        offsets = lcp[active, None] + SYMBOLS_PER_WORD * np.arange(stride)
        lhs, rhs = (
            words.take(pos[active, None] + offsets, mode="clip")
            for pos in (left, right)
        )
        equal_words = np.logical_and.accumulate(lhs == rhs, axis=1).sum(axis=1)
        lcp[active] += SYMBOLS_PER_WORD * equal_words
        active, stride = active[equal_words == stride], 2 * stride
    diff_bits = words[left + lcp] ^ words[right + lcp]
    unmatched = np.searchsorted(
        1 << SYMBOL_BITS * np.arange(SYMBOLS_PER_WORD), diff_bits, "right"
    )
    return lcp + SYMBOLS_PER_WORD - unmatched
