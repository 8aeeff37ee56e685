"""Helpers for reading shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from barcast.session import temporary_setting


def shuffled(df: DataFrame, metric: str = "shuffleRecordsWritten") -> list[int]:
    """Execute `df` and return `metric` for each shuffle, in descending order.

    Automatic broadcast joins and AQE are disabled to mimic the plan used for large tables.
    """
    spark = df.sparkSession
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
    return sorted(
        (node.metrics().apply(metric).value() for node in exchanges), reverse=True
    )


def _walk_plan(plan) -> Iterator:
    yield plan
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))
