"""Split texts into passages by winnowing (Schleimer et al., "Winnowing", 2003).

A window is a fixed-length substring. Its anchor (minimizer) is the k-gram inside it with the
minimum hash, so identical windows have the same anchor at the same offset. Consecutive windows that
share an anchor form a passage.
"""

from typing import NamedTuple

import numpy as np

from barcast.llm.ragged import Ragged, find_run_bounds

HASH_BASE = 0x9E3779B97F4A7C15


class Passages(NamedTuple):
    """Per-passage arrays: text index, passage and anchor offsets, their hashes, and anchor count."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor_start: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    uses: np.ndarray


class Winnower:
    """Winnows batches of up to `size` bytes using a polynomial rolling hash."""

    def __init__(self, window_length: int, anchor_length: int, size: int):
        self._window = window_length
        self._anchor = anchor_length
        self._powers = np.cumprod(np.full(size, HASH_BASE, np.uint64))
        self._inverses = np.cumprod(np.full(size, pow(HASH_BASE, -1, 2**64), np.uint64))
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64(2 ** size.bit_length() - 1)

    def passages(self, texts: Ragged, join_periods: bool) -> Passages:
        """Split texts into passages. Each text must be at least one window long.

        Periodic text selects the same anchor repeatedly. `join_periods` merges these repeats into
        one passage and counts them in `uses`.
        """
        size = len(texts.values)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            (texts.values + np.uint64(1)) * self._powers[:size], out=prefix_sums[1:]
        )
        num_kgrams = size - self._anchor + 1
        hashes = (
            prefix_sums[self._anchor :] - prefix_sums[:num_kgrams]
        ) * self._inverses[:num_kgrams]

        minima = hashes & ~self._position_mask | self._positions[:num_kgrams]
        span = 1
        while step := min(span, self._window - self._anchor + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step

        window_stops = texts.bounds[1:] - self._window + 1
        bounds = np.union1d(
            find_run_bounds(minima), np.append(texts.bounds[:-1], window_stops)
        )
        text_idx = np.searchsorted(texts.bounds, bounds[:-1], "right") - 1
        in_text = bounds[:-1] < window_stops[text_idx]
        text_idx, starts, stops = (
            text_idx[in_text],
            bounds[:-1][in_text],
            bounds[1:][in_text] + self._window - 1,
        )
        anchor_starts = (minima[starts] & self._position_mask).view(np.int64)

        run_bounds = np.union1d(
            find_run_bounds(hashes[anchor_starts] if join_periods else anchor_starts),
            find_run_bounds(text_idx),
        )
        text_idx, starts, anchor_starts = (
            arr[run_bounds[:-1]] for arr in (text_idx, starts, anchor_starts)
        )
        stops = stops[run_bounds[1:] - 1]
        content_hashes = (prefix_sums[stops] - prefix_sums[starts]) * self._inverses[
            starts
        ]
        offsets = (
            arr - texts.bounds[text_idx] for arr in (starts, stops, anchor_starts)
        )
        signed_hashes = hashes[anchor_starts].view(np.int64), content_hashes.view(
            np.int64
        )
        return Passages(text_idx, *offsets, *signed_hashes, np.diff(run_bounds))
