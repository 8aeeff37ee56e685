"""Document column helpers, and row keys for joining back to documents after dropping the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.scratch import materialize

ROW_KEY = ["row_id", "row_hash"]


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary").alias(name)


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key_columns() -> list[Column]:
    """Return the `ROW_KEY` columns: non-null, and equal for rows with the same id and text."""
    return [
        F.coalesce(doc_id(), F.lit(-(2**63))).alias("row_id"),
        F.xxhash64(text_bytes()).alias("row_hash"),
    ]


def with_serial_ids(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Add a unique `serial` column, so that even identical rows can go to different partitions.

    The result is stored with `materialize` to keep the serials stable across task retries.
    """
    return materialize(df.withColumn("serial", F.monotonically_increasing_id()), folder)


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `ROW_KEY` is in `keys`, with their columns unchanged."""
    keyed_df = docs.select(F.struct("*").alias("row"), *row_key_columns())
    return keyed_df.join(keys.select(ROW_KEY), ROW_KEY, "left_semi").select("row.*")
