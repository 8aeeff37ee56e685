"""Shared helpers for reading, writing and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barcast.operators.skew import SHUFFLE_PARTITIONS_KEY, estimate_partition_count
from barcast.schemas import INPUT_SCHEMAS
from barcast.scratch import scratch_scope
from barcast.sources.tables import Warehouse

MAX_BYTES_PER_BATCH = 64 << 30


def read_input_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, with the schema of input table `name`.

    A backlog is processed in micro-batches of about `batch_bytes` each.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder)


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `process_batch`, checkpointed in `warehouse`.

    The caller sets the trigger and starts the query. The last batch may be reprocessed after a
    restart. Scratch folders are cleaned up after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    checkpoint_path = warehouse.path_of(f"_progress/{name}")
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_with_cleanup)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all currently available data."""
    # State partitions are fixed at first start and never coalesced, so cap them on small clusters.
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(
        SHUFFLE_PARTITIONS_KEY,
        min(int(original_partitions), estimate_partition_count(spark)),
    )
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
    query.awaitTermination()
