"""Partition a corpus into small shards that co-locate every repeated substring with a duplicate.

Texts are winnowed using windows of the minimum match length and anchors of half that length. Only
hashes and positions are shuffled to find the anchors that occur more than once.

* A passage with a unique anchor contains no duplicate and is dropped.
* All passages of a non-skewed anchor go to one shard, keyed by the location of one of them.
  Adjacent anchors of a long duplicate pick the same location, so it is shuffled as a single span.
* A skewed anchor has too much text for one shard. Its identical passages only need to be matched
  against each other, so they are salted. One representative of each distinct passage (a variant) is
  sorted by the context before the anchor and then by the context after it, which resolves all
  windows with a rare context on either side. Trimming the variants leaves few distinct cores, and
  those are matched window by window.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.corpus import ROW_KEY
from barcast.llm.ragged import Ragged, concat_ranges, chunk_by_size, find_run_bounds
from barcast.llm.spans import BATCH_BYTES, SPAN_COLUMNS, extract_span_texts, merge_spans
from barcast.llm.tasks import (
    Batches,
    Rows,
    map_batches,
    map_rows,
    split_batches_by_bytes,
)
from barcast.llm.winnowing import Passages, Winnower
from barcast.operators.skew import join_lookup
from barcast.scratch import materialize, create_scratch_folder, scratch_scope

LOCALITY_BLOCK_WINDOWS = 8192
MAX_ANCHOR_BYTES = 1 << 16
HASH_BATCH_BYTES = 1 << 16


def assign_shards(
    texts: DataFrame, min_length: int, anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return `shard`, `ROW_KEY`, `start` and `text` for each span that may contain duplicates.

    An anchor is skewed if its passages exceed `anchor_bytes` in total, which bounds the shard size.
    """
    texts = _limit_to_two_copies(texts)
    shared = _filter_shared_keys(_extract_passages(texts, min_length))
    fits_in_shard = F.col("bytes") <= anchor_bytes
    assignments = [
        shared.filter(fits_in_shard).select(*SPAN_COLUMNS, F.col("home").alias("shard"))
    ]
    if not (skewed := shared.filter(~fits_in_shard)).isEmpty():
        assignments += _shard_skewed_passages(skewed, texts, min_length, anchor_bytes)
    # Merge only consecutive windows. A window sent to the same shard twice would match itself.
    spans = merge_spans(
        reduce(DataFrame.unionByName, assignments), ["shard"], min_length - 1
    )
    return extract_span_texts(texts, spans)


def _limit_to_two_copies(texts: DataFrame) -> DataFrame:
    """Keep at most two copies of each duplicate row, since more would produce no new matches.

    The copies share a `ROW_KEY`, so salting could not spread their spans across tasks.
    """
    hot_ids = materialize(
        texts.groupBy("row_id").count().filter(F.col("count") > 2).drop("count")
    )
    if hot_ids.isEmpty():
        return texts
    row_counts = texts.join(hot_ids, "row_id", "semi").groupBy(*ROW_KEY, "text").count()
    copies = F.array_repeat("text", F.least("count", F.lit(2)).cast("int"))
    capped = materialize(row_counts.select(*ROW_KEY, F.explode(copies).alias("text")))
    return texts.join(hot_ids, "row_id", "anti").unionByName(capped)


def _shard_skewed_passages(
    skewed: DataFrame, texts: DataFrame, min_length: int, anchor_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `SPAN_COLUMNS` and `shard` that together cover the skewed passages."""
    passages = skewed.select(F.xxhash64("key", "content").alias("key"), *SPAN_COLUMNS)
    deduped = passages.groupBy(F.col("key").alias("shard")).agg(
        F.min(F.struct(*SPAN_COLUMNS)).alias("span")
    )
    variants = extract_span_texts(texts, deduped.select("span.*", "shard"))
    variants = materialize(_extract_anchor_contexts(variants, min_length))
    periodic = variants.filter(F.col("stop") - F.col("start") > F.length("text"))
    yield periodic.select(*SPAN_COLUMNS, _locality_key().alias("shard"))

    context_length = min_length // 2
    depth = F.col("depth")
    start = (F.col("anchor_start") - F.length("before")).alias("start")
    stop = (
        F.col("anchor_start") + min_length - context_length + F.length("after")
    ).alias("stop")
    for sort_col, other_col in (("before", "after"), ("after", "before")):
        variants = _shard_by_sorted_context(
            variants, sort_col, max(anchor_bytes // min_length, 1)
        )
        resolved = variants.withColumn(
            other_col, F.substring(other_col, 1, context_length - depth - 1)
        )
        yield resolved.filter(F.length(sort_col) > depth).select(
            *ROW_KEY, start, stop, "shard"
        )
        variants = variants.withColumn(sort_col, F.substring(sort_col, 1, depth))
        variants = variants.filter(depth + F.length(other_col) >= context_length).drop(
            "shard", "depth"
        )

    core = F.substring("text", start - F.col("start") + 1, stop - start).alias("core")
    cores = variants.select(core, *ROW_KEY, start, stop)
    hashed_cores = cores.select(
        F.xxhash64("core", F.lit("core")).alias("key"), *SPAN_COLUMNS
    )
    candidates = passages.union(hashed_cores).union(
        _hash_distinct_windows(cores, min_length)
    )
    yield _assign_salted_shards(
        _filter_shared_keys(candidates.withColumn("uses", F.lit(1))), anchor_bytes
    )


def _shard_by_sorted_context(
    variants: DataFrame, context_col: str, shard_rows: int
) -> DataFrame:
    """Sort each anchor's variants by `context_col` and split them into shards of `shard_rows`.

    Adds `shard` and `depth`, the longest context prefix a variant shares with the first or last row
    of its shard. Any variant that shares a longer prefix with it sorts between those two rows and
    is therefore in the same shard.
    """
    columns = variants.columns
    get_anchor = itemgetter(columns.index("key"))
    get_context = itemgetter(columns.index(context_col))

    def split_into_shards(rows: Rows) -> Rows:
        shards = (
            part
            for _, group in groupby(rows, get_anchor)
            for part in batched(group, shard_rows)
        )
        for shard_idx, shard in enumerate(shards):
            bounds = get_context(shard[0]), get_context(shard[-1])
            for row in shard:
                yield *row, shard_idx, max(
                    len(commonprefix([get_context(row), bound])) for bound in bounds
                )

    sort_keys = ["key", context_col, *ROW_KEY, "anchor_start"]
    ordered = variants.repartitionByRange(*sort_keys).sortWithinPartitions(sort_keys)
    sharded = map_rows(
        ordered, split_into_shards, f"{variants.schema.toDDL()}, shard long, depth int"
    )
    shard = F.xxhash64(F.lit(context_col), F.spark_partition_id(), "shard")
    return materialize(sharded.withColumn("shard", shard))


def _hash_distinct_windows(cores: DataFrame, min_length: int) -> DataFrame:
    """Deduplicate the cores and return a hash `key` and `SPAN_COLUMNS` for each sliding window."""
    distinct_cores = cores.groupBy("core").agg(
        F.min(F.struct(*SPAN_COLUMNS)).alias("span")
    )
    shifts = F.explode(F.sequence(F.lit(0), F.length("core") - min_length)).alias(
        "shift"
    )
    start = F.col("start") + F.col("shift")
    return distinct_cores.select("core", "span.*", shifts).select(
        F.xxhash64(F.substring("core", F.col("shift") + 1, min_length)).alias("key"),
        *ROW_KEY,
        start.alias("start"),
        (start + min_length).alias("stop"),
    )


def _locality_key() -> Column:
    """Return a hash identifying the document block in which a span starts."""
    return F.xxhash64(*ROW_KEY, F.floor(F.col("start") / LOCALITY_BLOCK_WINDOWS))


def _filter_shared_keys(spans: DataFrame) -> DataFrame:
    """Keep spans whose `key` is used more than once, adding its total `bytes` and `home` shard."""
    folder = create_scratch_folder(spans.sparkSession)
    with scratch_scope():
        spans = materialize(spans)
        key_stats = spans.groupBy("key").agg(
            (F.sum("uses") > 1).alias("shared"),
            F.sum(F.col("stop") - F.col("start")).alias("bytes"),
            F.min(_locality_key()).alias("home"),
        )
        return materialize(
            join_lookup(spans, key_stats.filter("shared").drop("shared"), ["key"]),
            folder,
        )


def _assign_salted_shards(duplicates: DataFrame, anchor_bytes: int) -> DataFrame:
    """Assign groups of identical strings to salted shards.

    If a string is the only member of its group in a shard, another occurrence is added to that
    shard so that it still has a match.
    """
    # With power-of-two salt counts, overlapping strings of one duplicate mostly get the same salt.
    num_salts = F.pow(
        2, F.ceil(F.log2(F.ceil(4 * F.col("bytes") / anchor_bytes)))
    ).cast("long")
    salted = duplicates.withColumn(
        "shard", F.xxhash64("home", F.pmod(_locality_key(), num_salts))
    )
    buckets = materialize(
        salted.filter(num_salts > 1)
        .groupBy("key", "shard")
        .agg(
            F.count("*").alias("members"), F.min(F.struct(*SPAN_COLUMNS)).alias("span")
        )
    )
    key_bounds = buckets.groupBy("key").agg(
        F.min("span").alias("first"), F.max("span").alias("last")
    )
    other_span = F.when(F.col("span") == F.col("first"), F.col("last")).otherwise(
        F.col("first")
    )
    singletons = join_lookup(buckets.filter(F.col("members") == 1), key_bounds, ["key"])
    replicas = singletons.withColumn("twin", other_span).select("twin.*", "shard")
    return salted.select(*SPAN_COLUMNS, "shard").unionByName(replicas)


def _build_winnower(min_length: int) -> Winnower:
    size = max(HASH_BATCH_BYTES, LOCALITY_BLOCK_WINDOWS + min_length)
    return Winnower(min_length, min_length - min_length // 2, size)


def _extract_passages(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each passage's span, anchor hash (`key`), hash (`content`) and anchor `uses` count."""

    def winnow(batches: Batches) -> Iterator[tuple]:
        winnower = _build_winnower(min_length)
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            data, bounds = Ragged.of_bytes(batch["text"])
            block_counts = -(
                -np.maximum(np.diff(bounds) - min_length + 1, 0)
                // LOCALITY_BLOCK_WINDOWS
            )
            row_idx = np.repeat(np.arange(len(batch)), block_counts)
            offsets = concat_ranges(block_counts) * LOCALITY_BLOCK_WINDOWS
            starts = bounds[row_idx] + offsets
            stops = np.minimum(
                starts + LOCALITY_BLOCK_WINDOWS + min_length - 1, bounds[row_idx + 1]
            )
            for lo, hi in chunk_by_size(stops - starts, HASH_BATCH_BYTES):
                blocks = Ragged.of_ranges(data, starts[lo:hi], stops[lo:hi])
                passages = winnower.passages(blocks, join_periods=True)
                keys = batch.select(ROW_KEY).take(row_idx[lo + passages.text]).columns
                span = (
                    offsets[lo + passages.text] + pos
                    for pos in (passages.start, passages.stop)
                )
                yield *keys, *span, passages.anchor, passages.content, passages.uses

    schema = "row_id long, row_hash long, start int, stop int, key long, content long, uses int"
    return map_batches(texts, winnow, schema)


def _extract_anchor_contexts(passages: DataFrame, min_length: int) -> DataFrame:
    """Return the passage bytes `before` (reversed) and `after` each anchor occurrence.

    Consecutive identical passages, as in periodic text, are collapsed into the first one, with
    `stop` extended to the end of the run.
    """

    def extract_contexts(batches: Batches) -> Iterator[tuple]:
        winnower = _build_winnower(min_length)
        for batch in split_batches_by_bytes(batches, "text", HASH_BATCH_BYTES):
            data, bounds = texts = Ragged.of_bytes(batch["text"])
            occurrences = winnower.passages(texts, join_periods=False)
            runs = np.union1d(
                find_run_bounds(occurrences.content), find_run_bounds(occurrences.text)
            )
            first = Passages(*(column[runs[:-1]] for column in occurrences))
            start, stop, anchor = bounds[first.text] + (
                first.start,
                first.stop,
                first.anchor_start,
            )
            text = Ragged.of_ranges(data, start, stop)
            before = Ragged.of_ranges(data[::-1], len(data) - anchor, len(data) - start)
            after = Ragged.of_ranges(data, anchor + min_length - min_length // 2, stop)
            *keys, offset = batch.select([*ROW_KEY, "start"]).take(first.text).columns
            positions = offset.to_numpy() + (
                first.start,
                occurrences.stop[runs[1:] - 1],
                first.anchor_start,
            )
            yield *keys, *positions, first.anchor, *map(
                Ragged.to_binary, (text, before, after)
            )

    numeric_fields = (
        "row_id long, row_hash long, start int, stop int, anchor_start int, key long"
    )
    return map_batches(
        passages,
        extract_contexts,
        f"{numeric_fields}, text binary, before binary, after binary",
    )
