"""Helpers for running NumPy code in Spark tasks over Arrow batches of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.llm.ragged import chunk_by_size, find_run_bounds

Batches = Iterable[pa.RecordBatch]
Rows = Iterable[Sequence]
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 7 << 20
CELLS_PER_ROW = 16
ROWS_PER_BATCH = 256


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields each batch as columns in schema order.

    Spark holds several off-heap copies of each batch, and by default a batch of text can reach
    64 MB. If the session has no explicit limit, this sets it to the smaller `ARROW_BATCH_BYTES`.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks, so release freed memory before going idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, ARROW_BATCH_BYTES)
    return df.mapInArrow(process_partition, spark_schema)


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through `func` as tuples, as needed for record-oriented file I/O."""

    def iter_rows(batches: Batches) -> Rows:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                columns = batch.slice(start, ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def process_partition(batches: Batches) -> Iterator[zip]:
        return (
            zip(*chunk) for chunk in batched(func(iter_rows(batches)), ROWS_PER_BATCH)
        )

    return map_batches(df, process_partition, schema)


def split_batches_by_bytes(
    batches: Batches, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `limit` bytes in `column`, unless it is a single row."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Batches, key: str, limit: int, measured: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that no group is split across batches.

    Each batch has at most `limit` rows, or `limit` bytes in the `measured` column if one is given.
    A group that exceeds the limit gets its own batch.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = find_run_bounds(rows[key].to_numpy())
        sizes = np.diff(bounds)
        if measured:
            sizes = np.add.reduceat(
                pc.binary_length(rows[measured]).to_numpy(), bounds[:-1]
            )
        *complete, pending = (
            rows[bounds[lo] : bounds[hi]] for lo, hi in chunk_by_size(sizes, limit)
        )
        yield from complete
    if pending is not None:
        yield pending


def sum_arrays(
    df: DataFrame, func: Callable[[Batches], Iterable[np.ndarray]], shape: Sequence[int]
) -> np.ndarray:
    """Return the element-wise sum of the fixed-shape arrays `func` yields across all partitions.

    Each task computes a partial sum, and the partial sums are aggregated by cell in a shuffle, so
    memory use does not grow with the input size.
    """
    num_cells = math.prod(shape)
    num_rows = math.ceil(num_cells / CELLS_PER_ROW)
    cell_cols = [f"cell_{i}" for i in range(CELLS_PER_ROW)]

    def sum_partition(batches: Batches) -> Iterator[Sequence]:
        partial_sum = np.zeros((num_rows, CELLS_PER_ROW))
        for array in func(batches):
            partial_sum.ravel()[:num_cells] += array.ravel()
        nonzero_rows = np.flatnonzero(partial_sum.any(axis=1))
        yield nonzero_rows, *partial_sum[nonzero_rows].T

    schema = ", ".join(["line int", *(f"{name} double" for name in cell_cols)])
    sums = (
        map_batches(df, sum_partition, schema)
        .groupBy("line")
        .agg(*map(F.sum, cell_cols))
    )
    nonzero_rows, *columns = (column.to_numpy() for column in sums.toArrow().columns)
    total = np.zeros((num_rows, CELLS_PER_ROW))
    total[nonzero_rows] = np.column_stack(columns)
    return total.ravel()[:num_cells].reshape(shape)


class WorkerSingleton:
    """Lazily evaluates `factory(*data)` once per Python worker and caches the result.

    `data` is broadcast, so it must be plain data of bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *data: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        # Workers cache broadcast values between tasks, so anything stored in one is cached too.
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
