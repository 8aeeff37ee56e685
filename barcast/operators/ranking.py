"""Row number, rank and lead/lag operators for groups that may be too large for one task.

With `split_groups=False` each operator is a plain window function, which sorts a group in one task.
With `split_groups=True` it gets the same result by range partitioning each group across many tasks.
Group keys must be non-null, and the ordering must have no ties.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.skew import join_lookup
from barcast.scratch import materialize


def with_row_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_groups: bool = True,
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the group size as `group_rows`."""
    if not split_groups:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position = F.row_number().over(window).cast("long") - 1
        return df.withColumns(
            {"position": position, "group_rows": F.count("*").over(full_window)}
        )

    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(
            *keys,
            "_slice",
            (preceding_rows - F.col("_first_id")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    position = (F.col("_id") + F.col("_offset")).alias("position")
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *df.columns, position, "group_rows"
    )


def with_mean_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    output_col: str,
    split_groups: bool = True,
) -> DataFrame:
    """Add the one-based rank of `value_col` within each group. Ties get their average rank.

    `value_col` must be non-null, and `id_col` must be unique within a group.
    """
    if not split_groups:
        window = Window.partitionBy(*keys).orderBy(value_col)
        return df.withColumn(
            output_col, (F.rank().over(window) + F.count("*").over(window)) / 2
        )
    numbered = with_row_position(df, keys, [value_col, id_col])
    ranks = numbered.groupBy(*keys, value_col).agg(
        (F.avg("position") + 1).alias(output_col)
    )
    return join_lookup(numbered.select(df.columns), ranks, [*keys, value_col])


def with_offset_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    offset: int,
    split_groups: bool = True,
) -> DataFrame:
    """Add `position` and `neighbour`, the value of `value_col` `offset` rows ahead in the group."""
    numbered = with_row_position(df, keys, order_by, split_groups).drop("group_rows")
    if not split_groups:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return numbered.withColumn("neighbour", F.lead(value_col, offset).over(window))
    shifted = numbered.select(
        *keys,
        (F.col("position") - offset).alias("position"),
        F.col(value_col).alias("neighbour"),
    )
    return numbered.join(shifted, [*keys, "position"], "left")
