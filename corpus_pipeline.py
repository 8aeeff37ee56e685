"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet before the next starts.
All but the last preserve the document schema. The first stage drops null and empty texts and the
second drops duplicate rows; each operator documents how it handles them when used standalone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.exact_dedup import drop_exact_duplicates
from barcast.llm.importance import filter_by_importance
from barcast.llm.inputs import resolve_tokenizer, read_quality_targets, read_table
from barcast.llm.jobs import PACKING_END_ID
from barcast.llm.packing import split_into_pieces, pack_pieces
from barcast.llm.simhash import drop_near_duplicates
from barcast.llm.substring_dedup import remove_duplicate_substrings
from barcast.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shuffles_released,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    return filter_by_importance(docs, read_quality_targets(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicate substrings and drop the documents left empty as a result."""
    return remove_duplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    return pack_pieces(split_into_pieces(docs, resolve_tokenizer(), PACKING_END_ID))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("suffix_array_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_dir = create_scratch_folder(spark)
        with scratch_scope(), shuffles_released(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs
