"""Streaming queries over incoming quote lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.quote_text import has_seven_fields
from barcast.functions.times import utc_hour
from barcast.operators import quotes
from barcast.schemas import BAR_KEY, LINE_KEY
from barcast.scratch import materialize
from barcast.session import run_concurrently
from barcast.sources.tables import Warehouse
from barcast.streaming.batches import for_each_batch

_BLOCK_KEY = ("hour_start", "fetch_id", "block")


def maintain_bars(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest quotes into `live_bars` and rejected lines into `live_quarantine`.

    The table's precedence columns favor the later download, so a batch is written without reading
    the table, and a late-arriving older file cannot overwrite a restatement.
    """
    bars_table = warehouse.table("live_bars")
    quarantine_table = warehouse.table("live_quarantine")

    def process_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: bars_table.upsert(
                quotes.winning_quotes(batch_df), BAR_KEY, quotes.QUOTE_PRECEDENCE
            ),
            lambda: quarantine_table.upsert(quotes.rejected_lines(batch_df), LINE_KEY),
        )

    return for_each_batch(lines, warehouse, "live_bars", process_batch)


def maintain_feed_health(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain file, line and malformed counts and max line length per UTC hour in `feed_health`.

    Redelivered lines are deduplicated however late they arrive. The streaming state tracks each
    line as one bit in a per-download bitmap, which is partially aggregated before the shuffle. The
    bitmap counts are stored in `feed_downloads`, from which each batch's affected hours are
    re-aggregated.
    """
    downloads_table = warehouse.table("feed_downloads")
    health_table = warehouse.table("feed_health")

    def process_batch(batch_df: DataFrame) -> None:
        updated_blocks = materialize(batch_df)
        downloads_table.upsert(updated_blocks, _BLOCK_KEY)
        sum_exprs = [
            F.sum(name).alias(name) for name in ("files", "n_lines", "malformed")
        ]
        hourly_totals = (
            downloads_table.read()
            .join(
                updated_blocks.select("hour_start").distinct(),
                "hour_start",
                "left_semi",
            )
            .groupBy("hour_start")
            .agg(*sum_exprs, F.max("longest_line").alias("longest_line"))
        )
        health_table.upsert(hourly_totals, ["hour_start"])

    return for_each_batch(
        _count_distinct_lines(lines), warehouse, "feed_health", process_batch
    )


def _count_distinct_lines(lines: DataFrame) -> DataFrame:
    """Count distinct lines per hour, download and block (one bitmap bucket of line numbers)."""

    def count_distinct_if(condition: Column) -> Column:
        bit_position = F.when(condition, F.bitmap_bit_position("line_no"))
        return F.bitmap_count(F.bitmap_construct_agg(bit_position))

    bucket_columns = {
        "hour_start": utc_hour("fetched_at"),
        "block": F.bitmap_bucket_number("line_no"),
    }
    return (
        lines.withColumns(bucket_columns)
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.max((F.col("line_no") == 1).cast("long")).alias("files"),
            count_distinct_if(F.lit(True)).alias("n_lines"),
            count_distinct_if(~has_seven_fields(F.col("line"))).alias("malformed"),
            F.max(F.length("line")).alias("longest_line"),
        )
    )
