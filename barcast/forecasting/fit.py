"""Fit one forecaster per group of samples, with all groups trained in parallel.

A group is one series in one experiment, so its size is bounded by the number of dates. Samples have
the group keys plus `dt`, `x`, `label` and `split`. Test samples and samples with missing values are
filtered out before training, and a group with no training samples produces no model.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.forecasting.arrays import deserialize_network, serialize_weights
from barcast.forecasting.dealing import (
    assign_fits_to_tasks,
    can_skip_rebalancing,
    estimate_task_count,
)
from barcast.forecasting.descent import Learner, train
from barcast.forecasting.network import Network
from barcast.forecasting.settings import Settings
from barcast.operators.samples import filter_complete_samples
from barcast.schemas import RUN_KEY, WEIGHTS_SCHEMA
from barcast.scratch import materialize

EPOCH_METRICS = ("loss", "accuracy", "val_loss", "val_accuracy")
_EPOCH_FIELDS = ", ".join(f"{name}: double" for name in EPOCH_METRICS)
MODEL_SCHEMA = (
    "settings string, lookback int, fitted_rows bigint, validation_rows bigint, parameters bigint, "
    "kept_epoch int, start_loss double, train_loss double, val_loss double, "
    f"history array<struct<epoch: int, {_EPOCH_FIELDS}>>, {WEIGHTS_SCHEMA}"
)
# Limits on the number and estimated memory of the models that a task trains at once.
_FITS_IN_MEMORY, _BYTES_IN_MEMORY = 512, 128 << 20
_BYTES_PER_EPOCH, _BYTES_PER_WEIGHT = 300, 32
_VALUES_PER_ROW = 1 << 18


def fit_forecasters(
    samples: DataFrame,
    grid: Sequence[Settings],
    keys: Sequence[str] = RUN_KEY,
    keep_best: bool = False,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a model for each group with at least `min_rows` training samples.

    Returns one row per model, with the key columns followed by `MODEL_SCHEMA`. If `grid` has several
    settings, the `experiment` key selects which to use. By default a model keeps its final weights,
    and an epoch's `loss` is the mean over its batches. With `keep_best`, training and validation
    loss are evaluated after each epoch, and the weights with the lowest `val_loss` are kept.
    Persist the result, or every action on it will retrain the models.
    """
    return _fit_groups(samples, None, grid, keys, keep_best, min_rows)


def continue_fitting(
    samples: DataFrame,
    models: DataFrame,
    grid: Sequence[Settings],
    keys: Sequence[str] = RUN_KEY,
    keep_best: bool = False,
) -> DataFrame:
    """Like `fit_forecasters`, but warm-start each group from its weights in `models`.

    The stored weights determine the architecture, and `start_loss` is their loss on the samples.
    """
    return _fit_groups(samples, models, grid, keys, keep_best)


def loss_history(models: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return one row of metrics per model and epoch.

    `is_best` flags the epoch with the lowest `val_loss`, the earliest on ties. Accuracy is the
    fraction of labels that equal the prediction rounded to the nearest integer.
    """
    val_losses = F.col("history.val_loss")
    best_epoch = F.array_position(val_losses, F.array_min(val_losses)).alias(
        "best_epoch"
    )
    count_cols = ["fitted_rows", "validation_rows"]
    epochs = models.select(*keys, *count_cols, best_epoch, "history").select(
        "*", F.inline("history")
    )
    is_best = F.col("epoch").eqNullSafe(F.col("best_epoch")).alias("is_best")
    return epochs.select(*keys, "epoch", *count_cols, *EPOCH_METRICS, is_best)


def _pack_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each group's samples into flat, date-ordered arrays, bucketed to limit row size."""
    values_per_sample = F.size("x") * F.size(F.col("x")[0]).cast("long")
    date_bucket = F.floor(
        F.unix_date("dt") * values_per_sample / _VALUES_PER_ROW
    ).alias("stretch")
    sample = F.struct("dt", F.flatten("x").alias("x"), "label")
    return (
        filter_complete_samples(samples.where(F.col("split") != "test"))
        .groupBy(
            *keys, (F.col("split") == "validation").alias("held_back"), date_bucket
        )
        .agg(
            F.max(F.size("x")).alias("lookback"),
            F.max(F.size(F.col("x")[0])).alias("features"),
            F.count("*").alias("samples"),
            F.sort_array(F.collect_list(sample)).alias("rows"),
        )
        .withColumns({"x": F.flatten("rows.x"), "label": F.col("rows.label")})
        .drop("rows")
    )


def _fit_groups(
    samples: DataFrame,
    initial_models: DataFrame | None,
    grid: Sequence[Settings],
    keys: Sequence[str],
    keep_best: bool,
    min_rows: int = 1,
) -> DataFrame:
    settings_by_name = {settings.experiment: settings for settings in grid}
    if len(settings_by_name) < len(grid):
        raise ValueError("Two experiments share a name")
    if len(grid) > 1 and "experiment" not in keys:
        raise ValueError("Several experiments need 'experiment' among the keys")
    keys = list(keys)
    key_fields = samples.select(keys).schema.toNullable().fields
    schema = StructType(key_fields + StructType.fromDDL(MODEL_SCHEMA).fields)
    arrow_schema = to_arrow_schema(schema)

    def create_fit(key: dict, rows: Iterator[pa.StructScalar]) -> _Fit:
        settings = settings_by_name[key["experiment"]] if len(grid) > 1 else grid[0]
        return _Fit(key, list(rows), settings, keep_best)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        groups = groupby(rows, lambda row: {name: row[name].as_py() for name in keys})
        for fits in _chunk_fits_by_memory(starmap(create_fit, groups)):
            for fit, outputs, labels in train(fits):
                fit.end_epoch(outputs, labels)
            yield pa.RecordBatch.from_pylist(
                [fit.model_row() for fit in fits], arrow_schema
            )

    packed_df = _pack_samples(samples, keys)
    if initial_models is None and can_skip_rebalancing(samples, grid, keys):
        partitioned_df = _partition_by_group(packed_df, keys, min_rows)
    else:
        partitioned_df = _partition_by_cost(
            materialize(packed_df), initial_models, grid, keys, min_rows
        )
    sorted_df = partitioned_df.sortWithinPartitions(*keys, "held_back", "stretch")
    return sorted_df.mapInArrow(fit_batches, schema)


def _partition_by_group(
    packed_df: DataFrame, keys: list[str], min_rows: int
) -> DataFrame:
    """Co-locate each group's rows, with no shuffle if they are already partitioned by series."""
    group_window = Window.partitionBy(keys).orderBy("held_back", "stretch")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fitted_rows = F.sum(F.when(~F.col("held_back"), F.col("samples"))).over(full_window)
    with_counts = packed_df.dropna(subset=keys).withColumn("fitted_rows", fitted_rows)
    return with_counts.where(F.col("fitted_rows") >= min_rows)


def _partition_by_cost(
    packed_df: DataFrame,
    initial_models: DataFrame | None,
    grid: Sequence[Settings],
    keys: list[str],
    min_rows: int,
) -> DataFrame:
    """Co-locate each group's rows and initial weights, balancing cost across partitions."""
    fit_sizes = (
        packed_df.where(~F.col("held_back"))
        .groupBy(keys)
        .agg(F.sum("samples").alias("fitted_rows"), F.max("features").alias("features"))
        .where(F.col("fitted_rows") >= min_rows)
    )
    if initial_models is not None:
        # Add the weights as a row with null sample columns, which sorts first within its group.
        fit_sizes = fit_sizes.join(initial_models, keys, "left_semi")
        packed_df = packed_df.unionByName(
            initial_models.select(*keys, "lstm", "dense"), allowMissingColumns=True
        )
    num_tasks = estimate_task_count(fit_sizes, grid)
    return packed_df.join(
        assign_fits_to_tasks(fit_sizes, grid, keys, num_tasks), keys
    ).repartitionById(num_tasks, "task")


def _chunk_fits_by_memory(fits: Iterator["_Fit"]) -> Iterator[list["_Fit"]]:
    chunk, chunk_bytes = [], 0
    for fit in fits:
        chunk.append(fit)
        chunk_bytes += (
            fit.x.nbytes + fit.y.nbytes + _BYTES_PER_EPOCH * fit.settings.epochs
        )
        chunk_bytes += _BYTES_PER_WEIGHT * len(fit.network.weights)
        if len(chunk) == _FITS_IN_MEMORY or chunk_bytes > _BYTES_IN_MEMORY:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


class _Fit(Learner):
    """Training state for one group, including its loss history and the weights to save."""

    def __init__(
        self,
        key: dict,
        rows: list[pa.StructScalar],
        settings: Settings,
        keep_best: bool,
    ):
        weights_row = None if rows[0]["samples"].is_valid else rows.pop(0)
        x, y = (
            np.concatenate([row[name].values for row in rows])
            for name in ("x", "label")
        )
        x = x.reshape(len(y), rows[0]["lookback"].as_py(), -1)
        y = y.astype(float)
        x *= settings.scale
        y *= settings.scale
        fitted_rows = sum(
            row["samples"].as_py() for row in rows if not row["held_back"].as_py()
        )
        seed = hashlib.sha256(
            repr((settings.random_state, *key.values())).encode()
        ).digest()
        rng = np.random.default_rng(int.from_bytes(seed))
        if weights_row is None:
            network = Network.untrained(settings, x.shape[2], rng)
        else:
            network = deserialize_network(
                weights_row["lstm"], weights_row["dense"]
            ).rescaled(1 / settings.scale)
        super().__init__(network, settings, x[:fitted_rows], y[:fitted_rows], rng)
        self.key, self.keep_best = key, keep_best
        self.validation = x[fitted_rows:], y[fitted_rows:]
        self.start_loss = (
            None if weights_row is None else self._tested(network, self.x, self.y)[0]
        )
        self.history: list[dict] = []
        self.kept = {"val_loss": None}
        self.kept_network = network

    def end_epoch(self, outputs: np.ndarray, labels: np.ndarray) -> None:
        if self.keep_best:
            outputs = self.network.predict(self.x)
            labels = self.y
        metrics = *self._measured(outputs, labels), *self._tested(
            self.network, *self.validation
        )
        entry = {"epoch": len(self.history) + 1, **dict(zip(EPOCH_METRICS, metrics))}
        self.history.append(entry)
        if not self.keep_best and entry["epoch"] < self.settings.epochs:
            return
        best_val_loss = self.kept["val_loss"]
        if best_val_loss is None or entry["val_loss"] < best_val_loss:
            self.kept, self.kept_network = entry, self.network.astype(np.float64)

    def model_row(self) -> dict:
        return {
            **self.key,
            "settings": self.settings.to_json(),
            "lookback": self.x.shape[1],
            "fitted_rows": len(self.y),
            "validation_rows": len(self.validation[1]),
            "parameters": len(self.network.weights),
            "kept_epoch": self.kept["epoch"],
            "start_loss": self.start_loss,
            "train_loss": self._tested(self.kept_network, self.x, self.y)[0],
            "val_loss": self.kept["val_loss"],
            "history": self.history,
            **serialize_weights(self.kept_network.rescaled(self.settings.scale)),
        }

    def _tested(
        self, network: Network, x: np.ndarray, y: np.ndarray
    ) -> tuple[float | None, ...]:
        return self._measured(network.predict(x), y) if len(y) else (None, None)

    def _measured(self, outputs: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
        """Compute the loss and accuracy on unscaled returns."""
        outputs = outputs / self.settings.scale
        labels = labels / self.settings.scale
        return self.network.loss(outputs, labels), float(
            np.mean(np.rint(outputs) == labels)
        )
