"""Readers for the input tables, each stored as `<data_dir>/<name>.parquet` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from barcast.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_input(spark, data_dir, name) for name in names]
