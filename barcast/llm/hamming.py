"""Clustering of 64-bit fingerprints by Hamming distance, using deletion-variant signatures.

When split into `distance // 2 + 1` segments, two fingerprints within the distance differ by at most
one bit in some segment. Masking that bit as a wildcard makes the segments equal, so each
fingerprint is indexed under its 64 single-wildcard variants, and candidates with equal variants are
joined and verified. See Zhang et al., "HmSearch: An Efficient Hamming Distance Query Processing
Algorithm" (2013).

The join runs within tasks over sorted buckets and emits only a spanning forest of the matches, so
a dense cluster never produces a quadratic number of edges.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.ragged import find_run_bounds
from barcast.llm.tasks import Batches, map_batches, rebatch_by_group
from barcast.operators.components import find_connected_components
from barcast.operators.skew import repartition_by_keys
from barcast.scratch import materialize

FINGERPRINT_BITS = 64
TILE_ROWS = 32_768
BATCH_ROWS = 100_000
LINKS_PER_TASK = 1_000_000


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return `fingerprint, root`, where `root` is the minimum of the connected component.

    Roots and isolated fingerprints have no row. Buckets larger than `tile_rows` are split across
    several tasks.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    masks = _build_segment_masks(max_distance)
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    signatures = _build_signatures(distinct_df, masks, tile_rows)
    edges = materialize(_find_verified_edges(signatures, masks, max_distance))
    return find_connected_components(_contract_edges(edges)).toDF("fingerprint", "root")


def _build_segment_masks(max_distance: int) -> np.ndarray:
    """Return, for each bit position, the mask of the segment that contains it."""
    segment_ids = (
        np.arange(FINGERPRINT_BITS) * (max_distance // 2 + 1) // FINGERPRINT_BITS
    )
    return np.array(
        [_pack_mask(segment_ids == segment_id) for segment_id in segment_ids]
    )


def _pack_mask(bits: np.ndarray) -> np.int64:
    return np.packbits(bits, bitorder="little").view("<i8")[0]


def _build_signatures(
    distinct_df: DataFrame, masks: np.ndarray, tile_rows: int
) -> DataFrame:
    """Explode each fingerprint into its variants, partitioned and sorted by `bucket`.

    Fingerprints of a skewed variant are salted, and each pair of salts forms its own bucket.
    """
    wildcard = F.explode(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1))).alias(
        "wildcard"
    )
    segment_mask = F.lit(masks)[F.col("wildcard")]

    def to_variant(column: str) -> Column:
        variant_mask = F.lit(masks ^ (1 << np.arange(FINGERPRINT_BITS)))[
            F.col("wildcard")
        ]
        return F.col(column).bitwiseAND(variant_mask).alias("variant")

    # A variant covers two segment values, so counting segments is a cheap way to detect skew.
    segments = distinct_df.select(
        "fingerprint", F.explode(F.lit(np.unique(masks))).alias("mask")
    )
    segment_value = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")
    skewed_variants = (
        segments.groupBy("mask", segment_value)
        .count()
        .filter(F.col("count") > tile_rows // 2)
        .select("*", wildcard)
        .filter(segment_mask == F.col("mask"))
        .groupBy("wildcard", to_variant("value"))
        .agg(F.ceil(2 * F.sum("count") / tile_rows).alias("salts"))
    )

    num_salts = F.coalesce("salts", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_salts)
    other_salt = F.col("other_salt")
    bucket_cols = ["wildcard", "variant", "tile"]
    tiled = (
        # Repartition across all tasks first, since each narrow row explodes into 64.
        repartition_by_keys(distinct_df, ["fingerprint"])
        .select("fingerprint", wildcard)
        .select("*", to_variant("fingerprint"))
        .join(materialize(skewed_variants), ["wildcard", "variant"], "left")
        .withColumn("other_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .withColumn(
            "tile", F.least(salt, other_salt) * num_salts + F.greatest(salt, other_salt)
        )
        .select("fingerprint", *bucket_cols)
    )
    keyed = repartition_by_keys(tiled, bucket_cols).withColumn(
        "bucket", F.xxhash64(*bucket_cols)
    )
    return keyed.select("bucket", "wildcard", "fingerprint").sortWithinPartitions(
        "bucket"
    )


def _find_verified_edges(
    signatures: DataFrame, masks: np.ndarray, max_distance: int
) -> DataFrame:
    # A pair with an identical segment matches on every wildcard in it; emit it only for the first.
    is_segment_start = np.append(True, masks[1:] != masks[:-1])

    def self_join_buckets(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_group(batches, "bucket", BATCH_ROWS):
            bucket_sizes = np.diff(find_run_bounds(batch["bucket"].to_numpy()))
            candidates = batch.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
            buckets, wildcards, hashes = (
                column.to_numpy() for column in candidates.columns
            )
            union_find = _UnionFind(hashes)
            for left, right in _generate_candidate_pairs(buckets, hashes, max_distance):
                is_near = (
                    np.bitwise_count((hashes[left] ^ hashes[right]).view("u8"))
                    <= max_distance
                )
                left, right = left[is_near], right[is_near]
                wildcard_differs = (hashes[left] ^ hashes[right]) >> wildcards[
                    left
                ] & 1 == 1
                should_emit = wildcard_differs | is_segment_start[wildcards[left]]
                union_find.link(left[should_emit], right[should_emit])
            yield union_find.edges()

    return map_batches(signatures, self_join_buckets, "node long, parent long")


def _generate_candidate_pairs(
    buckets: np.ndarray, hashes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that share a bucket and may be within the distance.

    Fingerprints within the distance match exactly on one of `max_distance + 1` interleaved bands of
    bits. Sorting by each band in turn avoids almost all comparisons in the large buckets of a large
    corpus.
    """
    for band in range(max_distance + 1):
        band_keys = hashes & _pack_mask(
            np.arange(FINGERPRINT_BITS) % (max_distance + 1) == band
        )
        order = np.lexsort((band_keys, buckets))
        run_bounds = np.union1d(
            find_run_bounds(buckets[order]), find_run_bounds(band_keys[order])
        )
        rows = np.arange(len(order))
        remaining_in_run = np.repeat(run_bounds[1:], np.diff(run_bounds)) - rows - 1
        for offset in range(1, remaining_in_run.max(initial=0) + 1):
            rows = rows[remaining_in_run[rows] >= offset]
            yield order[rows], order[rows + offset]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each bounded partition of edges into star graphs, preserving the components."""

    def contract_partition(batches: Batches) -> Iterator[tuple]:
        if endpoints := [np.column_stack(batch.columns).ravel() for batch in batches]:
            union_find = _UnionFind(np.concatenate(endpoints))
            left = np.arange(0, sum(map(len, endpoints)), 2)
            union_find.link(left, left + 1)
            yield union_find.edges()

    partitioned_df = edges.repartition(
        max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    )
    return map_batches(partitioned_df, contract_partition, "node long, parent long")


class _UnionFind:
    """Union-find over the values of an array, with the minimum of each set as its root."""

    def __init__(self, values: np.ndarray):
        self._values, self._node_of_row = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._values))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self._node_of_row[left_rows]
        right = self._node_of_row[right_rows]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        has_parent = self._roots != np.arange(len(self._roots))
        return self._values[has_parent], self._values[self._roots[has_parent]]
