"""Series as sparse, date-indexed vectors for linear algebra on small batches within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.schemas import TICKER_KEY


def build_series_vectors(
    df: DataFrame, value_col: str = "ret", keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Collect each series' non-null values and epoch days into one `*keys, days, values` row."""
    points = F.collect_list(
        F.struct(F.unix_date("dt").alias("days"), F.col(value_col).alias("values"))
    )
    collected = df.dropna(subset=value_col).groupBy(*keys).agg(points.alias("points"))
    return collected.select(*keys, "points.days", "points.values")


class VectorBatch:
    """A task's sparse vectors, which can be densified in subsets over the union of their `days`."""

    def __init__(self, vectors: pa.Table):
        self._days = row_views(vectors["days"])
        self._values = row_views(vectors["values"])
        self._first, last_day = (
            pc.min_max(pc.list_flatten(vectors["days"])).as_py().values()
        )
        day_mask = np.zeros(last_day - self._first + 1, bool)
        for vector_days in self._days:
            day_mask[vector_days - self._first] = True
        self._columns = np.cumsum(day_mask) - 1
        self.days = np.flatnonzero(day_mask) + self._first

    def matrix(self, indices: Sequence[int], absent: float = 0.0) -> np.ndarray:
        """Return a dense vector-by-day matrix for `indices`, filling missing days with `absent`."""
        matrix = np.full((len(indices), len(self.days)), absent)
        for row, index in zip(matrix, indices):
            row[self._columns.take(self._days[index] - self._first)] = self._values[
                index
            ]
        return matrix


def to_dense_matrix(
    vectors: pa.Table, absent: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense matrix with a row per vector and a column per observed day, and those days."""
    batch = VectorBatch(vectors)
    return batch.matrix(range(len(vectors)), absent), batch.days


def row_views(list_column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each row in an Arrow list column."""
    return [row.values.to_numpy() for row in list_column]
