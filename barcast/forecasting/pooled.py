"""Data-parallel training of a single forecaster on the pooled samples of all series.

In each epoch, every shard trains its own copy of the weights and Spark averages the copies
(Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010). The output layer is then
solved exactly by least squares over all samples. Only averaged results are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.forecasting.arrays import serialize_weights
from barcast.forecasting.descent import Learner, train
from barcast.forecasting.network import Network
from barcast.forecasting.settings import Settings
from barcast.operators.samples import filter_complete_samples
from barcast.operators.skew import repartition_by_keys
from barcast.schemas import BAR_KEY, WEIGHTS_SCHEMA
from barcast.scratch import materialize

SHARD_ROWS = 16_384
POOLED_MODEL_SCHEMA = (
    f"settings string, lookback int, fitted_rows bigint, {WEIGHTS_SCHEMA}"
)
# Relative singular value cutoff for the output layer's solve; directions below it get zero weight.
_RANK_CUTOFF = 1e-10


class _Shard(NamedTuple):
    number: int
    x: np.ndarray
    y: np.ndarray


def fit_pooled(
    samples_df: DataFrame, settings: Settings, rows_per_shard: int = SHARD_ROWS
) -> DataFrame:
    """Fit one model on all complete `train` samples. Return one row, or none if there are none.

    Samples must have a single feature. Shard assignment depends only on the data, so the model is
    independent of cluster size and task retries.
    """
    if settings.dense[-1][1] != "linear" or settings.scale != 1:
        raise ValueError("A pooled forecaster needs a linear output and takes no scale")
    spark = samples_df.sparkSession
    schema = StructType.fromDDL(POOLED_MODEL_SCHEMA)
    features_and_label = F.concat(F.flatten("x"), F.array(F.col("label").cast("float")))
    train_df = filter_complete_samples(samples_df.where(F.col("split") == "train"))
    hashed_df = train_df.select(
        F.xxhash64(*BAR_KEY).alias("draw"), features_and_label.alias("numbers")
    )
    fitted_rows = hashed_df.count()
    if not fitted_rows:
        return spark.createDataFrame([], schema)
    network = _train(
        _pack_shards(hashed_df, math.ceil(fitted_rows / rows_per_shard)), settings
    )
    model_row = {
        "settings": settings.to_json(),
        "lookback": settings.lookback,
        "fitted_rows": fitted_rows,
        **serialize_weights(network),
    }
    return spark.createDataFrame(
        pa.Table.from_pylist([model_row], to_arrow_schema(schema)), schema
    )


def _train(shards: DataFrame, settings: Settings) -> Network:
    seed = abs(settings.random_state or 0)
    network = Network.untrained(settings, 1, np.random.default_rng(seed)).astype(
        np.float32
    )
    for epoch in range(settings.epochs):
        train_epoch = partial(
            _train_on_shards, network, settings.but(epochs=1), [seed, epoch]
        )
        network.weights[:] = _weighted_mean_over_shards(shards, train_epoch)
    output_layer = network.dense[-1]
    moments = _weighted_mean_over_shards(
        shards, partial(_compute_output_moments, network.astype(np.float64))
    )
    moments = moments.reshape(len(output_layer), -1)
    output_layer[:] = np.linalg.lstsq(moments[:, :-1], moments[:, -1:], _RANK_CUTOFF)[0]
    return network


def _pack_shards(hashed_df: DataFrame, num_shards: int) -> DataFrame:
    """Materialize each shard as one flat row, so that each epoch scans it without a shuffle."""
    sharded_df = repartition_by_keys(
        hashed_df.withColumn("shard", F.pmod("draw", F.lit(num_shards))), ["shard"]
    )
    sorted_samples = F.sort_array(F.collect_list(F.struct("draw", "numbers")))
    agg_exprs = F.count("*").alias("rows"), F.flatten(sorted_samples.numbers).alias(
        "numbers"
    )
    return materialize(sharded_df.groupBy("shard").agg(*agg_exprs))


def _unpack_shard(row: pa.StructScalar) -> _Shard:
    matrix = row["numbers"].values.to_numpy().reshape(row["rows"].as_py(), -1)
    return _Shard(row["shard"].as_py(), matrix[:, :-1, None], matrix[:, -1])


def _train_on_shards(
    network: Network, settings: Settings, seed: list[int], shards: list[_Shard]
) -> list[np.ndarray]:
    learners = [
        Learner(
            network,
            settings,
            shard.x,
            shard.y,
            np.random.default_rng([*seed, shard.number]),
        )
        for shard in shards
    ]
    for _ in train(learners):
        pass
    return [learner.network.weights for learner in learners]


def _compute_output_moments(network: Network, shards: list[_Shard]) -> list[np.ndarray]:
    """Return each shard's flattened `[X'X, X'y] / n`, where X is the output layer's input."""
    moments = []
    for shard in shards:
        inputs = network.last_inputs(shard.x)
        moments.append((inputs @ np.vstack([inputs, shard.y]).T).ravel() / len(shard.y))
    return moments


def _weighted_mean_over_shards(
    shards: DataFrame, compute_vectors: Callable[[list[_Shard]], list[np.ndarray]]
) -> np.ndarray:
    """Compute one vector per shard and return their mean, weighted by shard row count."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = compute_vectors(
                [_unpack_shard(row) for row in batch.to_struct_array()]
            )
            vector_array = pa.array(vectors, pa.list_(pa.float64()))
            yield pa.record_batch({"rows": batch["rows"], "vector": vector_array})

    means_df = (
        shards.mapInArrow(process_batches, "rows bigint, vector array<double>")
        .select("rows", F.posexplode("vector").alias("place", "value"))
        .groupBy("place")
        .agg(F.sum(F.col("value") * F.col("rows")) / F.sum("rows"))
    )
    return np.array([mean for _, mean in sorted(means_df.collect())])
