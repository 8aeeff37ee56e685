"""Test that skew handling spreads large groups across tasks without changing the results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators import metrics, portfolios, ranking, skew
from barcast.schemas import CROSS_SECTION_KEY
from tests.building import RUN_SCHEMA, day, table
from tests.comparing import assert_same_rows

# Make Spark plan queries on small test inputs as it would on large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture(
    autouse=True, params=[{}, LARGE_TABLE_CONF], ids=["small", "as if large"]
)
def planner_settings(spark, request):
    for key, value in request.param.items():
        spark.conf.set(key, value)
    yield
    for key in request.param:
        spark.conf.unset(key)


@pytest.fixture
def runs(spark):
    """Return runs skewed towards one date with many ties, plus a few dates with few tickers."""
    rng = np.random.default_rng(0)
    rows = [
        (
            experiment,
            f"T{n}",
            day(day_offset),
            *rng.choice([-0.5, -0.0, 0.0, 0.25, rng.normal()], 2),
        )
        for experiment in ("a", "b")
        for day_offset, num_tickers in enumerate([400, 7, 3, 2, 1])
        for n in range(num_tickers)
    ]
    return table(spark, RUN_SCHEMA, rows)


def max_rows_per_task(df) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids).max()


def test_distributed_row_numbering_matches_window_function(runs):
    order_cols = ["prediction", "ticker", "dt"]
    split_df, window_df = (
        ranking.with_row_position(runs, ["experiment"], order_cols, split)
        for split in (True, False)
    )
    assert_same_rows(split_df.toArrow(), window_df.toArrow())


@pytest.mark.parametrize(
    "operator", [metrics.daily_rank_correlation, portfolios.long_short_curve]
)
def test_skew_handling_preserves_cross_sectional_results(runs, operator):
    large_groups_df = skew.find_large_groups(runs, CROSS_SECTION_KEY, max_rows=100)
    assert large_groups_df.count() == 2
    assert_same_rows(
        operator(runs, large_groups_df).toArrow(), operator(runs).toArrow()
    )


def test_salted_join_spreads_hot_key_across_tasks(spark):
    member_rows = [("HOT", n) for n in range(200)] + [("COLD", 0), ("NO SERIES", 0)]
    members_df = table(spark, "ticker string, fund int", member_rows)
    series_rows = [
        (ticker, n) for ticker in ("HOT", "COLD", "UNUSED") for n in range(3)
    ]
    series_df = table(spark, "ticker string, n int", series_rows)
    joined_df = skew.salted_join(members_df, series_df, uses_per_salt=10)
    assert_same_rows(
        joined_df.toArrow(), members_df.join(series_df, "ticker").toArrow()
    )
    assert max_rows_per_task(joined_df) < 200


def test_lookup_join_does_not_shuffle_hot_key_to_one_task(spark):
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(80_000, numPartitions=8).select(skewed_key, "id")
    assert (
        max_rows_per_task(skew.join_lookup(df, df.groupBy("key").count(), ["key"]))
        < 20_000
    )
