"""Read and write downloaded quote files. The ticker comes from the path, not the file contents.

A folder contains either one `<ticker>.csv` file per ticker, or one `ticker=<ticker>` partition
directory per ticker with any number of files.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.folders import Folder
from barcast.functions.quote_text import HEADER
from barcast.operators.quotes import quote_bars
from barcast.operators.skew import repartition_by_keys
from barcast.schemas import LINE_KEY

LINES_PER_FILE = 100_000
# An archived line may contain a CR, so restored files must be read with exactly this separator.
RESTORED_LINE_BREAK = "\n"
_EXTENSION_PATTERN = r"\.(csv|txt)(\.gz)?\z"


def read_quote_files(
    spark: SparkSession, folder: str, line_sep: str | None = None
) -> DataFrame:
    """Read the raw lines of every file under `folder` as `ticker, file, line`.

    Lines are split on `line_sep`, or by default on LF, CR or CRLF.
    """
    first_entry = next(
        (name for name in Folder(spark, folder) if name[0] not in "._"), ""
    )
    if first_entry.startswith("ticker="):
        schema = "value string, ticker string"
        ticker = F.coalesce("ticker", F.lit(""))
    else:
        schema = "value string"
        ticker = _strip_extension(F.col("_metadata.file_name"))
    raw_df = spark.read.schema(schema).text(folder, lineSep=line_sep)
    return raw_df.select(ticker, "_metadata.file_path", "value").toDF(
        "ticker", "file", "line"
    )


def ingest_quotes(
    spark: SparkSession, folder: str, strict: bool = True, line_sep: str | None = None
) -> DataFrame:
    """Parse the files under `folder` into one typed bar per quote, keeping duplicates.

    A line that is neither a quote nor a header fails the job unless `strict` is false.
    """
    return quote_bars(read_quote_files(spark, folder, line_sep), strict)


def write_quote_files(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Restore archived quote lines to a new folder of text files partitioned by ticker.

    Rows are deduplicated. Each ticker gets one file, except that high-volume tickers are split into
    files of about `lines_per_file` lines, each written by its own task. A header is prepended to
    every file, because readers treat a leading U+FEFF as a byte order mark.
    """
    file_counts = lines.groupBy("ticker").agg(
        F.ceil(F.count("*") / lines_per_file).alias("files")
    )
    file_index = F.pmod(F.xxhash64(*LINE_KEY), F.coalesce("files", F.lit(1))).alias(
        "file"
    )
    deduped_df = lines.select("ticker", *LINE_KEY, "line").distinct()
    salted_df = deduped_df.join(
        file_counts.filter(F.col("files") > 1), "ticker", "left"
    ).select("*", file_index)
    is_first_line = (
        F.row_number().over(Window.partitionBy("ticker", "file").orderBy(*LINE_KEY))
        == 1
    )
    output_lines = F.when(
        F.col("opens_file"), F.array(F.lit(HEADER), "line")
    ).otherwise(F.array("line"))
    (
        repartition_by_keys(salted_df, ["ticker", "file"])
        .withColumn("opens_file", is_first_line)
        .select("ticker", F.explode(output_lines))
        .write.partitionBy("ticker")
        .text(folder, lineSep=RESTORED_LINE_BREAK)
    )


def _strip_extension(file_name: Column) -> Column:
    """Decode a file name and remove its extension.

    Spark reports the name URI-encoded: `%` starts an escape, but `+` is a literal plus sign.
    """
    decoded = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, _EXTENSION_PATTERN, "")
