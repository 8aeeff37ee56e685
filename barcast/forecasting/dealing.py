"""Cost-based load balancing of fits across tasks, since cost varies widely between experiments."""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.forecasting.descent import choose_stack_size
from barcast.forecasting.network import Architecture
from barcast.forecasting.settings import Settings
from barcast.functions.literals import literal_map
from barcast.operators.skew import estimate_partition_count

FITS_PER_CHUNK = 100_000
# With this many series per task, hash partitioning balances the load well enough.
MIN_SERIES_PER_TASK = 16
# Several seconds of compute, enough to amortize the overhead of launching a task.
_TARGET_COST_PER_TASK = 2e10
# With this many tasks per core, the delay from stragglers is negligible.
_MAX_TASKS_PER_CORE = 64
# Non-arithmetic overhead per sample, layer and time step, as an equivalent number of weights.
_LAYER_OVERHEAD = 1500


class _ExperimentTotals(NamedTuple):
    """Total cost, fit count and stack count for one experiment."""

    work: float
    fits: int
    stacks: int


def can_skip_rebalancing(
    samples: DataFrame, grid: Sequence[Settings], keys: Sequence[str]
) -> bool:
    """Return whether there are enough series for each task to fit all experiments locally.

    Rebalancing would materialize and shuffle a copy of every series for each experiment.
    """
    min_groups = (
        MIN_SERIES_PER_TASK * len(grid) * estimate_partition_count(samples.sparkSession)
    )
    return len(grid) > 1 and samples.select(*keys).distinct().count() >= min_groups


def estimate_task_count(fit_sizes: DataFrame, grid: Sequence[Settings]) -> int:
    """Estimate the maximum number of tasks to use from each fit's `fitted_rows` and `features`.

    With only a few long tasks, stragglers leave cores idle. Expensive training therefore gets more
    tasks, as long as each task's cost still covers a full stack of any experiment.
    """
    spark = fit_sizes.sparkSession
    totals = _collect_experiment_totals(
        _with_estimated_cost(fit_sizes, grid), grid
    ).values()
    cost_per_task = max(
        [_TARGET_COST_PER_TASK, *(total.work / total.stacks for total in totals)]
    )
    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        sum(total.work for total in totals) / cost_per_task / num_cores
    )
    return max(
        estimate_partition_count(spark),
        num_cores * min(tasks_per_core, _MAX_TASKS_PER_CORE),
    )


def assign_fits_to_tasks(
    fit_sizes: DataFrame, grid: Sequence[Settings], keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Assign fits to tasks of equal cost, returning `*keys, task`.

    Cost is rows * epochs * steps * weights, estimated from each fit's `fitted_rows` and `features`.
    Fits are ordered by experiment, so cheap fits with the same architecture share a task and are
    trained together, while expensive fits are spread across tasks. Fewer than `num_tasks` tasks are
    used if that fills their stacks and still keeps every core busy.
    """
    fits = _with_estimated_cost(fit_sizes, grid)
    totals = _collect_experiment_totals(fits, grid)
    num_stacks = sum(total.stacks for total in totals.values())
    num_cores = fit_sizes.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_tasks, num_cores * math.ceil(num_stacks / num_cores))
    costs = {name: total.work for name, total in totals.items()}
    cost_offset = _lookup_by_experiment(
        grid, dict(zip(costs, accumulate(costs.values(), initial=0.0)))
    )
    # Hash each experiment's fits into chunks, so no single task has to sort all of them.
    chunk_counts = {
        name: math.ceil(total.fits / FITS_PER_CHUNK) for name, total in totals.items()
    }
    num_chunks = _lookup_by_experiment(grid, chunk_counts)
    chunk_id = F.pmod(F.xxhash64(*keys), num_chunks.cast("long"))
    chunk_window = Window.partitionBy(_experiment_column(grid), chunk_id)
    cost_midpoint = (
        F.sum("work").over(chunk_window.orderBy(F.desc("work"), *keys))
        - F.col("work") / 2
    )
    experiment_fraction = (
        chunk_id + cost_midpoint / F.sum("work").over(chunk_window)
    ) / num_chunks
    position = (
        cost_offset + experiment_fraction * _lookup_by_experiment(grid, costs)
    ) / (sum(costs.values()) or 1)
    return fits.select(*keys, F.floor(position * num_tasks).cast("int").alias("task"))


def _experiment_column(grid: Sequence[Settings]) -> Column:
    return F.col("experiment") if len(grid) != 1 else F.lit(grid[0].experiment)


def _lookup_by_experiment(grid: Sequence[Settings], values: dict[str, float]) -> Column:
    return literal_map(values, "double")[_experiment_column(grid)]


def _with_estimated_cost(fit_sizes: DataFrame, grid: Sequence[Settings]) -> DataFrame:
    base_costs = {s.experiment: _estimate_cost_per_row(s, 0) for s in grid}
    feature_costs = {
        s.experiment: _estimate_cost_per_row(s, 1) - _estimate_cost_per_row(s, 0)
        for s in grid
    }
    row_cost = _lookup_by_experiment(grid, base_costs) + _lookup_by_experiment(
        grid, feature_costs
    ) * F.col("features")
    return fit_sizes.withColumn("work", F.col("fitted_rows") * row_cost)


def _collect_experiment_totals(
    fits: DataFrame, grid: Sequence[Settings]
) -> dict[str, _ExperimentTotals]:
    settings_by_name = {s.experiment: s for s in grid}
    aggregations = F.sum("work"), F.count("*"), F.max("features")
    rows = sorted(fits.groupBy(_experiment_column(grid)).agg(*aggregations).collect())
    return {
        name: _ExperimentTotals(
            cost,
            num_fits,
            _count_stacks(settings_by_name[name], num_fits, num_features),
        )
        for name, cost, num_fits, num_features in rows
    }


def _count_stacks(settings: Settings, num_fits: int, num_features: int) -> int:
    architecture = Architecture(num_features, settings.lstm_units, settings.dense)
    return math.ceil(
        num_fits
        / choose_stack_size(architecture, settings.lookback, settings.batch_size)
    )


def _estimate_cost_per_row(settings: Settings, num_features: int) -> float:
    matrix_shapes = Architecture(
        num_features, settings.lstm_units, settings.dense
    ).matrices()
    cost_per_step = sum(map(math.prod, matrix_shapes)) + _LAYER_OVERHEAD * len(
        settings.lstm_units
    )
    return float(settings.epochs * settings.lookback * cost_per_step)
