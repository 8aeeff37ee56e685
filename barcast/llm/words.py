"""Tokenize a batch of texts into words, splitting on ASCII whitespace."""

import numpy as np

from barcast.llm.ragged import Ragged, lengths_to_bounds

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def split_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the words of all texts and the offsets that delimit each text's words."""
    in_word = ~is_whitespace(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = Ragged(
        texts.values[in_word], lengths_to_bounds(inclusive_ends - starts + 1)
    )
    return words, np.searchsorted(starts, texts.bounds)


def lag_within_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the previous word's 64-bit value for each word, or zero at the start of a text."""
    lagged = np.append(np.uint64(0), values)
    lagged[bounds] = 0
    return lagged[:-1]


def ascii_lowercase(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.bounds)
