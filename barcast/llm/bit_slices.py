"""Arithmetic on bit-sliced indexes, where slice `b` is a bitmap of bit `b` of every row's value.

See Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A bitmap is an array of 64-bit
words. The sums of several queries are worked out side by side, as bitmaps `[query, word]`.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Flags `[..., row]` as bitmaps `[..., word]`."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def slice_attributes(values: np.ndarray) -> np.ndarray:
    """Non-negative `values[row, attribute]` as slices `[bit, attribute, word]`."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    return np.array([to_bitmaps(values.T >> bit & 1 == 1) for bit in range(bits)])


def with_complements(slices: np.ndarray) -> np.ndarray:
    """The attributes, then their complements, then an attribute that is zero."""
    zero = np.zeros((len(slices), 1, slices.shape[2]), slices.dtype)
    return np.concatenate([slices, ~slices, zero], axis=1)


def weighted_sums(
    operands: np.ndarray, weights: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """The slices of `values @ weights[query] + excess[query]`, lowest first, and that `excess`.

    `operands` comes from `with_complements`. A weight is a few powers of two, added or subtracted.
    Each adds the attribute or its complement, shifted; complements cause the excess.
    """
    bits, attributes = len(operands), weights.shape[1]
    total = _CarrySaveSum(np.zeros((len(weights), operands.shape[2]), operands.dtype))
    excess = np.zeros(len(weights), np.int64)
    for shift, digits in enumerate(_signed_digits(weights)):
        chosen = np.arange(attributes) + attributes * (digits < 0)
        chosen[digits == 0] = 2 * attributes
        excess += np.count_nonzero(digits < 0, axis=1) * ((1 << bits) - 1) << shift
        for term in np.sort(chosen, axis=1).T[: np.count_nonzero(digits, axis=1).max()]:
            for bit in range(bits):
                total.add(shift + bit, operands[bit].take(term, axis=0))
    return total.slices(), excess


def top_rows(
    slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """`query, row, value` for the `k` largest values among each query's candidates.

    From the most significant slice down, rows are either sure to be in, or still level with the
    boundary. Those level to the end are exact ties, and the first of them take the places left.
    """
    sure = np.zeros_like(candidates)
    level = candidates
    for bitmap in reversed(slices):
        raised = level & bitmap
        all_fit = np.bitwise_count(sure | raised).sum(axis=1, keepdims=True) <= k
        sure = np.where(all_fit, sure | raised, sure)
        level = np.where(all_fit, level ^ raised, raised)

    places_left = k - np.bitwise_count(sure).sum(axis=1, dtype=np.int64)
    tied_query, tied_row = _members(level)
    tied_before = np.arange(len(tied_query)) - np.searchsorted(tied_query, tied_query)
    admitted = tied_before < places_left[tied_query]
    query, row = np.hstack([_members(sure), (tied_query[admitted], tied_row[admitted])])
    values = np.zeros(len(query), np.int64)
    for bitmap in reversed(slices):
        values = values << 1 | bitmap.view(np.int64)[query, row >> 6] >> (row & 63) & 1
    return query, row, values


def _members(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`query, row` of the set bits, in that order."""
    query, word = np.nonzero(bitmaps)
    which, bit = np.nonzero(
        bitmaps.view(np.int64)[query, word, None] >> np.arange(64) & 1
    )
    return query[which], word[which] * 64 + bit


def _signed_digits(numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Binary digits -1, 0 and 1, lowest first, with as few as possible that are not zero."""
    while numbers.any():
        digits = (numbers & 1) * (2 - (numbers & 3))
        numbers = (numbers - digits) >> 1
        yield digits


class _CarrySaveSum:
    """A running sum of bitmaps that holds at most two for each power of two."""

    def __init__(self, zero: np.ndarray):
        self._zero = zero
        self._waiting: dict[int, list[np.ndarray]] = defaultdict(list)

    def add(self, power: int, bitmap: np.ndarray) -> None:
        """Add `2**power` to the rows in `bitmap`, which the sum then owns."""
        while len(waiting := self._waiting[power]) == 2:
            first, second = waiting.pop(), waiting[0]
            carry = first & second
            first ^= second
            np.bitwise_xor(first, bitmap, out=second)
            bitmap &= first
            bitmap |= carry
            power += 1
        waiting.append(bitmap)

    def slices(self) -> list[np.ndarray]:
        """Settle all carries, and return one bitmap for each power of two."""
        settled = []
        while len(settled) <= max(self._waiting, default=-1):
            power = len(settled)
            while len(self._waiting[power]) != 1:
                self.add(power, self._zero.copy())
            settled.append(self._waiting[power][0])
        return settled
