"""Canonical, length-limited Huffman codes for token ids, with vectorized encoding and decoding."""

from functools import cached_property

import numpy as np

from barcast.llm.ragged import (
    Ragged,
    split_into_blocks,
    lengths_to_bounds,
    find_run_bounds,
)

# A code and its bit offset within a byte must fit in one 32-bit window.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits`. Ids that never occur get length zero.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, leaves_by_level = counts[:0], []
    for _ in range(max_bits):
        items = np.concatenate([counts[used_ids], packages])
        order = np.argsort(items, kind="stable")
        leaves_by_level.append(order < len(used_ids))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaves_by_level):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codes ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max())
        self._ordered = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._shares = 1 << (self._longest - lengths[self._ordered].astype(np.int64))
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        table_offsets = lengths_to_bounds(self._shares)[:-1].astype(np.uint64)
        self._top_aligned[self._ordered] = table_offsets << np.uint64(
            64 - self._longest
        )

    def encode(self, documents: Ragged, block_size: int) -> tuple[Ragged, Ragged]:
        """Encode non-empty documents, returning each one's bytes and its blocks' bit offsets."""
        bit_lengths = self.lengths[documents.values]
        padding = (
            -np.add.reduceat(bit_lengths, documents.bounds[:-1], dtype=np.uint8) & 7
        )
        bit_lengths[documents.bounds[1:] - 1] += padding
        positions = lengths_to_bounds(bit_lengths)

        # Codes that start in the same 32-bit word are summed, and may overflow into the next word.
        shifted = self._top_aligned[documents.values] >> (positions[:-1] & 31).view(
            np.uint64
        )
        last_in_word = find_run_bounds(positions[:-1] >> 5)[1:] - 1
        pairs = np.diff(np.cumsum(shifted)[last_in_word], prepend=np.uint64(0))
        words = np.append(pairs >> np.uint64(32), np.uint64(0)) | np.append(
            np.uint64(0), pairs
        )
        data = words.astype(">u4").view(np.uint8)[: positions[-1] >> 3]

        num_blocks = -(-documents.lengths // block_size)
        doc_offsets = positions[documents.bounds]
        block_offsets = positions[split_into_blocks(documents.bounds, block_size)[:-1]]
        block_offsets -= np.repeat(doc_offsets[:-1], num_blocks)
        return Ragged(data, doc_offsets >> 3), Ragged(
            block_offsets, lengths_to_bounds(num_blocks)
        )

    def decode(
        self, data: bytes, block_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode all blocks in lockstep, given each block's bit offset and number of token ids."""
        padded = np.frombuffer(data + bytes(3), np.uint8)
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        positions = block_offsets.astype(np.int64)
        mask = (1 << self._longest) - 1
        entries = np.empty((block_sizes.max(), len(block_sizes)), np.int32)
        for step_entries in entries:
            window = windows.take(positions >> 3, mode="clip")
            patterns = window >> (32 - self._longest - (positions & 7)) & mask
            self._table.take(patterns, out=step_entries, mode="clip")
            positions += step_entries & 31
        return entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> 5

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each max-length bit pattern to its first code's `id << 5 | length`."""
        entries = self._ordered << 5 | self.lengths[self._ordered]
        return np.repeat(entries.astype(np.int32), self._shares)
