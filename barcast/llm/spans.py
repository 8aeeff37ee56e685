"""Operations on spans: byte ranges of documents, represented as rows of `SPAN_COLUMNS`."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.corpus import ROW_KEY
from barcast.llm.ragged import Ragged
from barcast.llm.tasks import Batches, map_batches, split_batches_by_bytes

SPAN_COLUMNS = [*ROW_KEY, "start", "stop"]
BATCH_BYTES = 2 << 20


def merge_spans(spans: DataFrame, keys: list[str], min_overlap: int = 0) -> DataFrame:
    """Merge spans that overlap by at least `min_overlap` bytes, per document and `keys` group."""
    window = Window.partitionBy(*ROW_KEY, *keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition(*ROW_KEY)
        .withColumn("gap", F.col("start") + min_overlap > prev_max_stop)
        .withColumn("gaps", F.count_if("gap").over(window))
        .groupBy(*ROW_KEY, *keys, "gaps")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("gaps")
    )


def extract_span_texts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `shard`, `ROW_KEY`, `start` and `text` for each span, joining each document once."""

    def slice_texts(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            data, bounds = Ragged.of_bytes(batch["text"])
            row_idx = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())
            shard, start, stop = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            span_texts = Ragged.of_ranges(
                data, bounds[row_idx] + start, bounds[row_idx] + stop
            )
            yield shard, *batch.select(ROW_KEY).take(
                row_idx
            ).columns, start, span_texts.to_binary()

    span_list = F.collect_list(F.struct("shard", "start", "stop")).alias("spans")
    schema = "shard long, row_id long, row_hash long, start int, text binary"
    return map_batches(
        texts.join(spans.groupBy(ROW_KEY).agg(span_list), ROW_KEY), slice_texts, schema
    )
