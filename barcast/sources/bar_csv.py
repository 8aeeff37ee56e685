"""Headerless CSV buffers of bars: `ticker,dt,open,high,low,close,volume,adj_close`.

A buffer is a folder of numbered versions. Overwriting it adds a version, and readers use the latest
committed one, so a failed write leaves the previous version intact.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from barcast.folders import Folder
from barcast.functions.numbers import finite_columns
from barcast.functions.quote_text import quote_columns
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from barcast.session import temporary_setting

LINES_PER_FILE = 250_000
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_CSV_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_DATE_PATTERN = r"(?:[+-]?[0-9]{4,7}-[0-9]{2}-[0-9]{2})?"
_NUMBER_PATTERN = r"(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)?"
_BAR_RECORD_PATTERN = rf'\A(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),("?){_DATE_PATTERN}\1(?:,("?){_NUMBER_PATTERN}\2){{6}}\z'
_NEXT_LINE_PATTERN = r"(?!\z)([^\n]*+)\n?"
_NEXT_RECORD_PATTERN = rf"(?!\z)((?:{_QUOTED_FIELD_PATTERN})?[^\n]*+)\n?"


def write_bars_csv(bars: DataFrame, buffer_path: str, append: bool = False) -> None:
    """Overwrite or append to the buffer. Nulls and non-finite numbers become empty fields."""
    output_df = bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS).withColumns(
        finite_columns(*BAR_VALUE_COLUMNS)
    )
    current_path = (
        _find_latest_committed_version(bars.sparkSession, buffer_path)
        if append
        else None
    )
    target_path = current_path or _next_version_path(bars.sparkSession, buffer_path)
    _create_writer(output_df).options(**_CSV_OPTIONS).csv(
        target_path, mode="append", emptyValue=""
    )


def read_bars_csv(spark: SparkSession, buffer_path: str) -> DataFrame:
    """Read typed bars from a buffer or from plain CSV files. Empty fields are read as null.

    The read fails on a blank line, a wrong field count, an invalid date or a value that is not a
    finite number, regardless of which columns the query selects.
    """
    path = get_current_version_path(spark, buffer_path)
    records = (
        spark.read.text(path)
        if path == buffer_path
        else _read_and_split_files(spark, path, _NEXT_RECORD_PATTERN)
    )
    ticker = _extract_ticker_field()
    unquoted = F.replace(
        F.substring(ticker, 2, F.length(ticker) - 2), F.lit('""'), F.lit('"')
    )
    ticker = F.nullif(
        F.when(ticker.startswith('"'), unquoted).otherwise(ticker), F.lit("")
    )
    fields = F.split(F.replace(F.substring_index("value", ",", -7), F.lit('"')), ",")
    parsed_df = records.select("value", fields.alias("fields")).select(
        "*", ticker.alias("ticker"), *quote_columns(F.col("fields"))
    )
    is_valid = F.col("value").rlike(_BAR_RECORD_PATTERN)
    for index, name in enumerate(["dt", *BAR_VALUE_COLUMNS]):
        is_valid &= (F.col("fields")[index] == "") | F.col(name).isNotNull()
    # Validate inside the generator expression so that column pruning cannot remove the check.
    malformed_error = F.raise_error(
        F.format_string("Malformed bar line: '%s'", "value")
    )
    bar = F.array(F.struct(*BAR_KEY, *BAR_VALUE_COLUMNS))
    return parsed_df.select(F.inline(F.when(is_valid, bar).otherwise(malformed_error)))


def write_buffer_lines(
    lines: DataFrame,
    buffer_path: str,
    on_rejected: Callable[[DataFrame], None] | None = None,
) -> None:
    """Overwrite the buffer with the preformatted text in `buffer_line`.

    If `on_rejected` is given, rows with a null `buffer_line` are split off in the same pass, and
    the callback receives their other columns, which must be strings. If it raises, the previous
    version remains current.
    """
    spark = lines.sparkSession
    target_path = _next_version_path(spark, buffer_path)
    if on_rejected is None:
        _create_writer(lines.select("buffer_line")).text(target_path, lineSep="\n")
        return
    version_folder = Folder(spark, target_path)
    staging_dir = version_folder.create_temporary_folder("draft")
    try:
        on_rejected(_write_and_split_rejected(lines, f"{target_path}/{staging_dir}"))
        for name in list(Folder(spark, f"{target_path}/{staging_dir}/buffered=true")):
            version_folder.rename(f"{staging_dir}/buffered=true/{name}", name)
    finally:
        version_folder.remove_temporary_folder(staging_dir)
    version_folder.create_text("_SUCCESS", "")


def read_buffer_lines(spark: SparkSession, buffer_path: str) -> DataFrame:
    """Read the buffer as raw text, with columns `ticker, buffer_line`."""
    lines = _read_and_split_files(
        spark, get_current_version_path(spark, buffer_path), _NEXT_LINE_PATTERN
    )
    return lines.select(
        _extract_ticker_field().alias("ticker"), F.col("value").alias("buffer_line")
    )


def get_current_version_path(spark: SparkSession, buffer_path: str) -> str:
    """Return the path of the buffer's current files, e.g. for an external bulk loader."""
    committed_path = _find_latest_committed_version(spark, buffer_path)
    if committed_path is None and _list_versions(Folder(spark, buffer_path)):
        raise FileNotFoundError(f"No write to the buffer {buffer_path} has finished")
    return committed_path or buffer_path


def _create_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return writer.option("maxRecordsPerFile", LINES_PER_FILE)


def _write_and_split_rejected(lines: DataFrame, staging_path: str) -> DataFrame:
    """Write each `buffer_line` to `<staging_path>/buffered=true` and read back rejected rows."""
    spark = lines.sparkSession
    other_columns = lines.drop("buffer_line").columns
    # Cast to binary so that invalid UTF-8 survives the JSON round trip unchanged.
    json_record = F.to_json(
        F.struct(*[F.col(name).cast("binary").alias(name) for name in other_columns])
    )
    is_buffered = F.col("buffer_line").isNotNull().alias("buffered")
    writer = _create_writer(
        lines.select(is_buffered, F.coalesce("buffer_line", json_record))
    )
    # Allow more concurrent writers than the two output partitions so that tasks skip the sort.
    with temporary_setting(spark, MAX_CONCURRENT_WRITERS_KEY, "3"):
        writer.partitionBy("buffered").mode("append").text(staging_path, lineSep="\n")
    schema = ", ".join(
        [*(f"{name} binary" for name in other_columns), "buffered boolean"]
    )
    rejected_df = (
        spark.read.schema(schema).json(staging_path).filter(~F.col("buffered"))
    )
    return rejected_df.select(*[F.col(name).cast("string") for name in other_columns])


def _read_and_split_files(
    spark: SparkSession, version_path: str, pattern: str
) -> DataFrame:
    """Read each of a version's small files whole and split it into `value` rows using `pattern`.

    Spark's line reader would drop a leading U+FEFF and split on line breaks inside quoted fields.
    """
    files = spark.read.text(version_path, wholetext=True)
    return files.select(
        F.explode(F.regexp_extract_all("value", F.lit(pattern), 1)).alias("value")
    )


def _extract_ticker_field() -> Column:
    length = F.length("value") - F.length(F.substring_index("value", ",", -7)) - 1
    return F.left("value", length)


def _list_versions(folder: Folder) -> list[str]:
    return sorted(name for name in folder if re.fullmatch(r"edition-\d{6}", name))


def _next_version_path(spark: SparkSession, buffer_path: str) -> str:
    versions = [
        int(name.removeprefix("edition-"))
        for name in _list_versions(Folder(spark, buffer_path))
    ]
    return f"{buffer_path}/edition-{max(versions, default=0) + 1:06d}"


def _find_latest_committed_version(spark: SparkSession, buffer_path: str) -> str | None:
    folder = Folder(spark, buffer_path)
    for name in reversed(_list_versions(folder)):
        if folder.has(f"{name}/_SUCCESS"):
            return f"{buffer_path}/{name}"
    return None
