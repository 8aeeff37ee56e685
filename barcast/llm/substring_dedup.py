"""Exact substring deduplication (Lee et al., 2022) using run-length indexes.

Spans that may contain duplicates are partitioned into small shards that co-locate matching
substrings. These shards are highly repetitive, which suits a run-length index. Each task indexes a
few shards at a time, computes their matching statistics, and emits the spans of long matches.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.corpus import ROW_KEY, doc_id, row_key_columns, text_bytes
from barcast.llm.ragged import Ragged
from barcast.llm.run_index import find_long_matches
from barcast.llm.shards import MAX_ANCHOR_BYTES, assign_shards, merge_spans
from barcast.llm.tasks import Batches, map_batches, rebatch_by_group
from barcast.operators.skew import repartition_by_keys
from barcast.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shuffles_released,
)

MIN_LENGTH = 200
INDEX_BYTES = 1 << 16


def find_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the duplicate `spans` and the `remaining` bytes for every row.

    A byte is a duplicate if it lies in a `min_length`-byte substring that also occurs at another
    position, in the same text or a different one. All occurrences count, including overlapping
    ones, and duplicate rows match each other. `spans` lists the maximal runs of duplicate bytes as
    `start, stop`. Null text is treated as empty. Ids do not affect matching and may be null or
    non-unique.
    """
    spans = _find_duplicate_spans(docs, min_length, anchor_bytes)
    with_spans = docs.select(doc_id(), *row_key_columns(), text_bytes()).join(
        spans, ROW_KEY, "left"
    )
    return with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(F.col("text"), whole_characters=False).alias("remaining"),
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove the spans reported by `find_duplicate_substrings` from each document's `text`.

    A multi-byte character is removed entirely if any of its bytes is in a span. Documents that
    become empty are dropped. Documents with no duplicates are unchanged, even if null or empty.
    """
    spans = _find_duplicate_spans(docs, min_length, anchor_bytes)
    with_spans = docs.select(F.struct("*").alias("row"), *row_key_columns()).join(
        spans, ROW_KEY, "left"
    )
    has_duplicates = F.col("spans").isNotNull()
    remaining = _remove_spans(
        F.when(has_duplicates, text_bytes("row.text")), whole_characters=True
    )
    text = F.when(has_duplicates, remaining.cast("string")).otherwise(F.col("row.text"))
    deduped = with_spans.withColumn("text", text).filter(
        ~has_duplicates | (F.col("text") != "")
    )
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return deduped.select(updated_row).select("row.*")


def _find_duplicate_spans(
    docs: DataFrame, min_length: int, anchor_bytes: int
) -> DataFrame:
    """Return `ROW_KEY` and the sorted duplicate `spans` for each document that has duplicates."""
    if min_length < 1:
        raise ValueError("A repeat has at least one byte.")

    def find_matches(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_group(batches, "shard", INDEX_BYTES, measured="text"):
            row_idx, start, stop = find_long_matches(
                Ragged.of_bytes(batch["text"]), min_length
            )
            offset = batch["start"].to_numpy()[row_idx]
            yield *batch.select(ROW_KEY).take(
                row_idx
            ).columns, offset + start, offset + stop

    spark = docs.sparkSession
    folder = create_scratch_folder(spark)
    with scratch_scope(), shuffles_released(spark):
        shards = assign_shards(
            docs.select(*row_key_columns(), text_bytes()), min_length, anchor_bytes
        )
        partitioned = repartition_by_keys(shards, ["shard"]).sortWithinPartitions(
            "shard"
        )
        matches = map_batches(
            partitioned, find_matches, "row_id long, row_hash long, start int, stop int"
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
            "spans"
        )
        return materialize(
            merge_spans(matches, []).groupBy(ROW_KEY).agg(sorted_spans), folder
        )


def _remove_spans(text: Column, whole_characters: bool) -> Column:
    def strip_spans(data: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(s["stop"] for s in spans)]
        stops = [*(s["start"] for s in spans), len(data)]
        parts = (data[start:stop] for start, stop in zip(starts, stops))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip((text.as_py() for text in texts), spans.to_pylist())
        return pa.array(
            (strip_spans(data, ranges) if ranges else data for data, ranges in rows),
            pa.binary(),
        )

    return strip_spans_udf(text, "spans")
