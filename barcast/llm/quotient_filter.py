"""Counting quotient filters: compact multisets of fingerprints that merge losslessly.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017).
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barcast.llm.ragged import Ragged, lengths_to_bounds, concat_ranges, find_run_bounds

MAX_LOAD_FACTOR = 0.9
HEADER_FORMAT = "<BBI"
FLAGS_PER_SLOT = 3


@dataclass(frozen=True)
class QuotientFilter:
    """A filter that maps a fingerprint's quotient (high bits) to a slot and stores its remainder.

    Remainders with the same quotient form a sorted run, which starts at their home slot unless
    earlier runs shift it right. The run of the n-th `occupied` slot ends at the n-th set bit of
    `run_ends`. A remainder with a count above one is followed by slots flagged in `counters`, which
    hold the digits of `count - 1`.
    """

    fingerprint_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build a filter sized for one or more ascending, distinct fingerprints below `2**bits`."""
        target_slots = (len(counts) + np.count_nonzero(counts > 1)) / MAX_LOAD_FACTOR
        quotient_bits = min(int(target_slots).bit_length(), bits - 1)
        remainder_bits = bits - quotient_bits
        n_digits = -(-np.frexp(counts - 1)[1] // remainder_bits)

        entry_index = np.repeat(np.arange(len(counts)), 1 + n_digits)
        offset = concat_ranges(1 + n_digits)
        digit = (counts[entry_index] - 1) >> (
            np.maximum(offset - 1, 0) * remainder_bits
        )
        slot_values = np.where(offset > 0, digit, fingerprints[entry_index]) & (
            (1 << remainder_bits) - 1
        )
        home_slot = fingerprints[entry_index] >> remainder_bits
        ordinal = np.arange(len(entry_index))
        position = ordinal + np.maximum.accumulate(home_slot - ordinal)

        n_slots = max(1 << quotient_bits, position[-1] + 1)
        occupied, run_ends, counters = np.zeros((FLAGS_PER_SLOT, n_slots), bool)
        slots = np.zeros(n_slots, np.int64)
        occupied[home_slot] = True
        run_ends[position[find_run_bounds(home_slot)[1:] - 1]] = True
        counters[position] = offset > 0
        slots[position] = slot_values
        return cls(bits, remainder_bits, occupied, run_ends, counters, slots)

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters of any size, summing the counts of equal fingerprints."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        group_starts = find_run_bounds(fingerprints[order])[:-1]
        totals = np.add.reduceat(counts[order], group_starts)
        return cls.build(
            fingerprints[order[group_starts]], totals, filters[0].fingerprint_bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        stops = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(home_slots, np.append(0, stops[:-1]))
        used_slots = np.repeat(starts, stops - starts) + concat_ranges(stops - starts)
        entry_starts = np.flatnonzero(~self.counters[used_slots])
        encoded = Ragged(
            self.slots[used_slots], np.append(entry_starts, len(used_slots))
        )
        offset = concat_ranges(encoded.lengths)
        shifted_digits = encoded.values << (
            np.maximum(offset - 1, 0) * self.remainder_bits
        )
        counts = 1 + np.diff(
            lengths_to_bounds(shifted_digits * (offset > 0))[encoded.bounds]
        )
        quotients = np.repeat(home_slots, stops - starts)[entry_starts]
        return (quotients << self.remainder_bits) | encoded.values[entry_starts], counts

    def to_bytes(self) -> bytes:
        """Serialise the filter, using three flag bits plus the remainder bits for each slot."""
        remainder_planes = (self.slots >> bit & 1 for bit in range(self.remainder_bits))
        flag_planes = map(np.packbits, (self.occupied, self.run_ends, self.counters))
        header = struct.pack(
            HEADER_FORMAT, self.fingerprint_bits, self.remainder_bits, len(self.slots)
        )
        return b"".join([header, *flag_planes, *map(np.packbits, remainder_planes)])

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        bits, remainder_bits, n_slots = struct.unpack_from(HEADER_FORMAT, data)
        packed = np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
        planes = np.unpackbits(
            packed.reshape(FLAGS_PER_SLOT + remainder_bits, -1), axis=1, count=n_slots
        )
        slots = np.einsum(
            "b,bs->s", 1 << np.arange(remainder_bits), planes[FLAGS_PER_SLOT:]
        )
        return cls(bits, remainder_bits, *planes[:FLAGS_PER_SLOT].astype(bool), slots)
