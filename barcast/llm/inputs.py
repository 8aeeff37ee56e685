"""Readers for the input tables and tokenizers used by the text jobs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.bpe import load_tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of each document labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def resolve_tokenizer(
    filename: str = TOKENIZER_FILE, directory: str | None = None
) -> Tokenizer:
    """Load a tokenizer file from `directory`, which defaults to `$TOKENIZER_DIR`."""
    return load_tokenizer(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
    )
