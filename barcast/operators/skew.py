"""Partitioning and join helpers that balance tasks under data or compute skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from barcast.functions.literals import literal_map
from barcast.scratch import materialize, is_local_mode

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_GROUP_ROWS = 100_000
ROWS_PER_SALT = 64
MAX_SALTED_KEYS = 1000
MAX_SALTS = 1000
TASKS_PER_CORE = 2
# Sorting this many narrow rows takes about 250 MB per task.
ROWS_PER_TASK = 2_000_000


def estimate_sort_partitions(rows: int) -> int:
    """Estimate the number of partitions needed to sort `rows` rows in memory."""
    return math.ceil(rows / ROWS_PER_TASK)


def estimate_partition_count(spark: SparkSession, rows_made: int = 0) -> int:
    """Estimate partitions for a small input that is compute-heavy or expands to `rows_made` rows.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such a stage into a
    few tasks. A cluster may add executors later, so outside local mode the configured shuffle
    partition count is the minimum.
    """
    num_partitions = max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        estimate_sort_partitions(rows_made),
    )
    if is_local_mode(spark):
        return num_partitions
    return max(num_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], rows_made: int = 0
) -> DataFrame:
    """Repartition by `keys` into `estimate_partition_count` partitions.

    A subsequent `groupBy` on the same keys reuses this partitioning.
    """
    return rows.repartition(
        estimate_partition_count(rows.sparkSession, rows_made), *keys
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_made: int = 0
) -> PandasCogroupedOps:
    """Repartition and cogroup both sides by `keys`. They may derive from the same DataFrame."""
    # Alias the right side's columns to avoid ambiguous references to those shared with the left.
    right = right.select(*[F.col(name).alias(name) for name in right.columns])
    left_grouped, right_grouped = (
        repartition_by_keys(df, keys, rows_made).groupBy(*keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to an aggregate with one row per key.

    AQE broadcasts `lookup` if it is small enough, and otherwise splits the skewed partitions. Skew
    join handling requires both sides to come directly from a shuffle, hence the rebalance hint.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def salted_join(
    references: DataFrame,
    series: DataFrame,
    key: str = "ticker",
    uses_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join `references` to `series` on `key`, salting hot keys to distribute the fan-out.

    A stock held by a third of all funds has few input rows but a huge join output, which AQE cannot
    predict. Hot keys therefore get one salt per `uses_per_salt` rows in `references`. Other keys
    use a regular join that preserves the partitioning of `series`. `MAX_SALTED_KEYS` and
    `MAX_SALTS` cap the salting without affecting the result: beyond those limits, a key or salt
    accounts for under 0.1% of `references`.
    """
    key_counts = (
        references.dropna(subset=key)
        .groupBy(key)
        .count()
        .where(F.col("count") > uses_per_salt)
    )
    hot_keys = key_counts.orderBy(F.desc("count"), key).take(MAX_SALTED_KEYS)
    if not hot_keys:
        return references.join(series, key)

    salt_counts = {
        hot_key: min(math.ceil(n / uses_per_salt), MAX_SALTS) for hot_key, n in hot_keys
    }
    is_hot_key = F.col(key).isin(*salt_counts)
    num_salts = literal_map(salt_counts, "int")[F.col(key)]
    row_salt = F.pmod(F.hash(*references.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    join_keys = [key, "_salt"]
    salted_references = repartition_by_keys(
        references.where(is_hot_key).withColumn("_salt", row_salt), join_keys
    )
    replicated_series = repartition_by_keys(
        series.where(is_hot_key).withColumn("_salt", all_salts), join_keys
    )
    unsalted_result = references.where(~is_hot_key).join(series, key)
    return unsalted_result.unionByName(
        salted_references.join(replicated_series, join_keys).drop("_salt")
    )


def find_large_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the keys of groups with more than `max_rows` rows, too many to sort in one task."""
    return rows.groupBy(*keys).count().where(F.col("count") > max_rows).select(*keys)


def transform_by_group_size(
    rows: DataFrame,
    large_groups: DataFrame,
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform(rows, split_groups)`, with `split_groups` true only for `large_groups`.

    Splitting a group across tasks costs extra shuffles, so smaller groups skip it.
    """
    if large_groups.isEmpty():
        return transform(rows, False)
    large_groups = materialize(large_groups)
    small_result = transform(
        rows.join(large_groups, large_groups.columns, "left_anti"), False
    )
    return small_result.unionByName(
        transform(rows.join(large_groups, large_groups.columns, "left_semi"), True)
    )
