"""Exact top-k inner-product search over a bit-sliced index of quantised vectors.

The index is a table of blocks of rows. Queries come in blocks too, and a task takes one block
of each, so its memory is fixed and neither side is ever broadcast or collected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm import bit_slices
from barcast.llm.corpus import with_serials
from barcast.llm.ragged import counting_up
from barcast.llm.tasks import Batches, map_batches
from barcast.operators.skew import spread, task_count
from barcast.scratch import materialize

SCALE = 256
BLOCK_ROWS = 4096
BLOCK_QUERIES = 2048
LANES_PER_TASK = 4
WORDS_PER_STEP = 1 << 13
INDEX_SCHEMA = "ids array<long>, floors array<long>, bits int, slices binary"


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """`vec_id, vector`, with `floor(scale * x)` for each component `x` of `embedding`.

    Rows with a null id, a null vector, or a null or non-finite component are left out. So are those
    with a quantised norm of `2**31.5` or more, whose scores 64 bits could not hold.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The sum is null for a null component, and NaN or infinite for a non-finite one.
    size = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) ** 2)
    usable = embeddings.filter(F.col("vec_id").isNotNull() & (size < 2.0**63))
    vector = F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    return usable.select(F.col("vec_id").cast("long"), vector)


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Quantised vectors as blocks: ids, each attribute's least value, and the slices above it."""

    def slice_blocks(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            ordered = batch.sort_by("vec_id")
            size = math.ceil(len(batch) / math.ceil(len(batch) / block_rows))
            for first in range(0, len(batch), size):
                block = ordered.slice(first, size)
                values = _matrix(block["vector"])
                floors = values.min(axis=0)
                slices = bit_slices.slice_attributes(values - floors)
                yield [block["vec_id"].to_numpy()], [floors], [len(slices)], [
                    slices.tobytes()
                ]

    return map_batches(vectors.select("vec_id", "vector"), slice_blocks, INDEX_SCHEMA)


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `k` largest inner products of each quantised query.

    Ties go to the smaller id, and rows with the query's own id are passed over. A shorter vector
    counts as padded with zeros. Indexed rows that share an id are separate results; of queries that
    share one, the greatest vector is asked.
    """
    index = with_serials(index)
    queries = materialize(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    groups = max(math.ceil(queries.count() / block_queries), 1)
    # A task keeps only the best of all blocks in its lane, so fewer lanes shuffle fewer scores.
    enough = math.ceil(LANES_PER_TASK * task_count(index.sparkSession) / groups)
    lanes = max(min(index.count(), enough), 1)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    lane = F.pmod(F.xxhash64("serial"), lanes)
    blocks = index.withColumns({"lane": lane, "group": every(groups)})
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), groups).alias("group"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .withColumn("lane", every(lanes))
    )

    def search_tiles(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield from _search_tile(tile, k)

    tile_key = ["lane", "group"]
    tiles = spread(blocks, tile_key).join(
        spread(asked, tile_key).hint("merge"), tile_key
    )
    found = map_batches(tiles, search_tiles, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_tile(tile: pa.StructScalar, k: int) -> Iterator[tuple]:
    """The best `k` rows of one block for each query of one group."""
    ids = tile["ids"].values.to_numpy()
    floors = tile["floors"].values.to_numpy()
    shape = tile["bits"].as_py(), len(floors), math.ceil(len(ids) / 64)
    slices = np.frombuffer(tile["slices"].as_py(), "<u8").reshape(shape)
    operands = bit_slices.with_complements(slices)
    query_ids, vectors = tile["queries"].values.flatten()
    step = max(WORDS_PER_STEP // shape[2], 1)
    for first in range(0, len(vectors), step):
        askers = query_ids.slice(first, step).to_numpy()
        weights = _matrix(vectors.slice(first, step), len(floors))[:, : len(floors)]
        sums, excess = bit_slices.weighted_sums(operands, weights)
        candidates = bit_slices.to_bitmaps(askers[:, None] != ids)
        query, row, value = bit_slices.top_rows(sums, candidates, k)
        yield askers[query], ids[row], value + (weights @ floors - excess)[query]


def _matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Vectors as the rows of a matrix, padded with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), counting_up(lengths)] = (
        vectors.flatten()
    )
    return matrix
