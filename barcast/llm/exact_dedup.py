"""Exact deduplication using counting quotient filters.

Texts are duplicates if their bytes match after ASCII lower-casing. Each partition counts its
fingerprints in one filter per fingerprint range, and the filters are then merged by range. Only
texts whose fingerprint occurs more than once are compared byte by byte. This limits skew: a text
that makes up a third of the table adds just one entry per filter, and one row per task to that
comparison.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.corpus import doc_id, text_bytes
from barcast.llm.quotient_filter import QuotientFilter
from barcast.llm.ragged import find_run_bounds
from barcast.llm.tasks import Batches, map_batches
from barcast.operators.skew import join_lookup
from barcast.scratch import materialize

FINGERPRINT_BITS = 60
ROWS_PER_FILTER = 1 << 18
MIN_RANGE_BITS = 4


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256` for every input row.

    The largest id in each duplicate group is kept, with null ids ranked lowest. Null and empty
    texts are treated as equal. Rows with the same id and text each count towards `group_size` and
    get the same `kept` value. Lowering `fingerprint_bits` gives smaller filters and more
    comparisons, but never changes the result.
    """
    unique, candidates = _split_unique_and_candidates(docs, fingerprint_bits)
    candidates = materialize(
        candidates.select("doc_id", "text_sha256", _case_folded_text("row.text"))
    )
    groups = candidates.groupBy("folded").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    columns = ["doc_id", "keep_id", "group_size", is_kept, "text_sha256"]
    return unique.select(columns).union(
        join_lookup(candidates, groups, ["folded"]).select(columns)
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Ties are broken arbitrarily."""
    unique, candidates = _split_unique_and_candidates(docs, fingerprint_bits)
    max_id_row = F.max_by("row", F.struct("doc_id")).alias("row")
    deduplicated = candidates.groupBy(_case_folded_text("row.text")).agg(max_id_row)
    return unique.select("row.*").union(deduplicated.select("row.*"))


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, num_rows: int
) -> DataFrame:
    """Return the `fingerprint` values that occur more than once. `num_rows` may be an estimate."""
    range_bits = min(
        max((num_rows // ROWS_PER_FILTER).bit_length(), MIN_RANGE_BITS), bits - 1
    )
    low_bits = bits - range_bits

    def build_filters(batches: Batches) -> Iterator[tuple]:
        for values in _buffer_fingerprints(batches):
            distinct, counts = np.unique(values, return_counts=True)
            range_ids, low = np.divmod(distinct, 1 << low_bits)
            bounds = find_run_bounds(range_ids)
            chunks = zip(np.split(low, bounds[1:-1]), np.split(counts, bounds[1:-1]))
            filters = [
                QuotientFilter.build(*chunk, low_bits).to_bytes() for chunk in chunks
            ]
            yield range_ids[bounds[:-1]], filters

    def merge_filters(group: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter.from_bytes(data) for data in group["filter"].to_pylist()
        ]
        low, counts = QuotientFilter.merge(filters).entries()
        return pa.table(
            {"fingerprint": group["range"][0].as_py() << low_bits | low[counts > 1]}
        )

    filters_df = map_batches(fingerprints, build_filters, "range long, filter binary")
    return filters_df.groupBy("range").applyInArrow(merge_filters, "fingerprint long")


def _buffer_fingerprints(batches: Batches) -> Iterator[np.ndarray]:
    """Buffer a partition's fingerprints into arrays, flushing on reaching `ROWS_PER_FILTER`."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= ROWS_PER_FILTER:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _split_unique_and_candidates(
    docs: DataFrame, bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique fingerprint and candidate duplicates that need comparing."""
    if not 1 <= bits <= FINGERPRINT_BITS:
        raise ValueError(f"A fingerprint has 1 to {FINGERPRINT_BITS} bits.")
    hash_prefix = F.conv(
        F.substring("text_sha256", 1, FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    # Making the column non-nullable stops Spark from recomputing the hash just to filter out nulls.
    fingerprint = F.coalesce(
        F.shiftright(hash_prefix, FINGERPRINT_BITS - bits), F.lit(0)
    )
    df = docs.select(F.struct("*").alias("row"), doc_id(), _text_digest("text"))
    df = df.withColumn("fingerprint", fingerprint)
    duplicates = materialize(
        find_duplicate_fingerprints(df.select("fingerprint"), bits, docs.count())
    )
    return df.join(duplicates, "fingerprint", "anti"), df.join(
        duplicates, "fingerprint", "semi"
    )


def _text_digest(column: str) -> Column:
    @F.arrow_udf("string")
    def folded_sha256(texts: pa.Array) -> pa.Array:
        digests = (hashlib.sha256(text.as_py().lower()).hexdigest() for text in texts)
        return pa.array(digests, pa.string())

    return folded_sha256(text_bytes(column)).alias("text_sha256")


def _case_folded_text(column: str) -> Column:
    @F.arrow_udf("binary")
    def fold_case(texts: pa.Array) -> pa.Array:
        return pa.array((text.as_py().lower() for text in texts), pa.binary())

    return fold_case(text_bytes(column)).alias("folded")
