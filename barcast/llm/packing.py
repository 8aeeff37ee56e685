"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

A histogram of piece lengths is computed over the whole corpus. An island-model genetic algorithm
evolves bin-packing plans for it, with one task per island and elite migration in a ring topology.
The best plan is small, so every task can look up a piece's position from its length and rank alone.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.bpe import BATCH_BYTES, broadcast_encoder, valid_utf8_text
from barcast.llm.corpus import doc_id, with_serial_ids
from barcast.llm.genetic import Island, PackingPlan, plan_cost
from barcast.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from barcast.llm.tasks import (
    Batches,
    WorkerSingleton,
    map_batches,
    split_batches_by_bytes,
    rebatch_by_group,
)
from barcast.operators.ranking import with_row_position

SEQUENCE_TOKENS = 1024
PLAN_SCHEMA = "island int, plan string, bins long, evenness double"


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each document, append `end_id` and split into pieces of at most `capacity` tokens.

    Returns `doc_id, piece, start, length, ids`, where `ids` holds little-endian 32-bit integers.
    Only a document's first piece may be shorter than `capacity`. A null or empty text is just the
    end id. Every row is treated as a separate document, regardless of its id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def encode_and_split(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids = encoder.get().encode(Ragged.of_bytes(batch["text"])).each_with(end_id)
            n_pieces = -(-ids.lengths // capacity)
            doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
            piece_index = concat_ranges(n_pieces)
            stop = (
                ids.lengths[doc_index]
                - (n_pieces[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(stop, capacity)
            packed_ids = Ragged(ids.values, lengths_to_bounds(length)).to_binary()
            yield batch["doc_id"].take(
                doc_index
            ), piece_index, stop - length, length, packed_ids

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(doc_id(), valid_utf8_text()), encode_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    islands: int = 6,
    epochs: int = 3,
    children: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are
    passed through, except that existing `sequence_id` and `offset` columns are overwritten. Each
    island generates `children` plans per epoch. Duplicate rows are packed as separate pieces.
    """
    spark = pieces.sparkSession
    indexed = with_serial_ids(pieces.select(F.struct("*").alias("row")))
    piece_lengths = indexed.select("row.doc_id", "row.piece", "row.length", "serial")
    plan = evolve_plan(
        spark, _demand(piece_lengths, capacity), islands, epochs, children, seed
    )
    layout = WorkerSingleton(spark, _SlotLayout, plan)

    def assign_slots(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            serial_ids, lengths, ranks = (column.to_numpy() for column in batch.columns)
            yield serial_ids, *layout.get().places(lengths, ranks)

    ranked = with_row_position(piece_lengths, ["length"], ["doc_id", "piece", "serial"])
    schema = "serial long, sequence_id long, offset long"
    assignments = map_batches(
        ranked.select("serial", "length", "position"), assign_slots, schema
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return indexed.join(assignments, "serial").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences: `sequence_id, doc_ids, lengths, ids`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


def evolve_plan(
    spark: SparkSession,
    demand: list[int],
    islands: int,
    epochs: int,
    children: int,
    seed: int,
) -> PackingPlan:
    """Return the best plan the island model finds for `demand[n]` pieces of each length `n`."""

    def run_epoch(epoch: int, batches: Batches) -> Iterator[tuple]:
        for population in rebatch_by_group(batches, "island", limit=1):
            island_id = population["island"][0].as_py()
            plans = list(map(_parse_plan, population["plan"].drop_null().to_pylist()))
            plans = Island(demand, f"{seed}/{island_id}/{epoch}").evolve(
                plans, children
            )
            for destination, plan in [
                ((island_id + 1) % islands, plans[0]),
                *((island_id, p) for p in plans),
            ]:
                bins, evenness = plan_cost(plan)
                yield [destination], [json.dumps(sorted(plan.items()))], [bins], [
                    float(evenness)
                ]

    populations = spark.range(islands).selectExpr(
        "int(id) AS island", "string(NULL) AS plan"
    )
    for epoch in range(epochs):
        partitioned = populations.repartitionById(
            islands, "island"
        ).sortWithinPartitions("island", "plan")
        populations = map_batches(partitioned, partial(run_epoch, epoch), PLAN_SCHEMA)
    return _parse_plan(populations.orderBy("bins", "evenness", "plan").first()["plan"])


def _parse_plan(text: str) -> PackingPlan:
    return {tuple(lengths): n_bins for lengths, n_bins in json.loads(text)}


def _demand(piece_lengths: DataFrame, capacity: int) -> list[int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces lack a length from 1 to {capacity}.")
    return [counts.get(length, 0) for length in range(capacity + 1)]


class _SlotLayout:
    """A plan's slots, sorted by length. A slot is one position across all bins of one pattern."""

    def __init__(self, plan: PackingPlan):
        patterns = Ragged(
            np.concatenate(list(plan)),
            lengths_to_bounds([len(lengths) for lengths in plan]),
        )
        bin_counts = np.array(list(plan.values()))
        pattern_index = patterns.owners()
        prefix_sums = lengths_to_bounds(patterns.values)
        order = np.argsort(patterns.values, kind="stable")
        self._lengths = patterns.values[order]
        self._offsets = (
            prefix_sums[:-1] - prefix_sums[patterns.bounds[pattern_index]]
        )[order]
        self._first_sequences = lengths_to_bounds(bin_counts)[pattern_index[order]]
        self._pieces_before = lengths_to_bounds(bin_counts[pattern_index[order]])

    def places(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset, given its rank among pieces of its length."""
        global_rank = (
            self._pieces_before[np.searchsorted(self._lengths, lengths)] + ranks
        )
        slot = np.searchsorted(self._pieces_before, global_rank, "right") - 1
        bin_index = global_rank - self._pieces_before[slot]
        return self._first_sequences[slot] + bin_index, self._offsets[slot]
