"""Gap detection and forward fill on the trading calendar: the dates when any ticker has a bar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.times import date_ordered_window, cumulative_window
from barcast.operators.bars import get_distinct_bar_dates, get_latest_bars, clean_loads
from barcast.schemas import BAR_KEY, CLOSE_COLUMNS, TICKER_KEY


def build_trading_calendar(loads: DataFrame) -> DataFrame:
    """Build the trading calendar as `day, dt`, where `day` is a zero-based index.

    It has at most 366 rows per year regardless of the ticker count, so it is marked for broadcast.
    """
    dates = clean_loads(loads).select("dt").distinct()
    sorted_dates = dates.agg(F.sort_array(F.collect_list("dt")).alias("dates"))
    return F.broadcast(sorted_dates.select(F.posexplode("dates").alias("day", "dt")))


def find_calendar_gaps(loads: DataFrame) -> DataFrame:
    """Return each range of trading days missing between two consecutive bars of a ticker."""
    calendar = build_trading_calendar(loads)
    gaps = (
        get_distinct_bar_dates(loads)
        .join(calendar, "dt")
        .select(
            "ticker",
            (F.lag("day").over(date_ordered_window(TICKER_KEY)) + 1).alias("first_day"),
            (F.col("day") - 1).alias("last_day"),
        )
        .withColumn(
            "missing_days", (F.col("last_day") - F.col("first_day") + 1).cast("long")
        )
        .filter(F.col("missing_days") > 0)
    )
    return (
        gaps.join(calendar.toDF("first_day", "gap_start"), "first_day")
        .join(calendar.toDF("last_day", "gap_end"), "last_day")
        .select("ticker", "gap_start", "gap_end", "missing_days")
    )


def forward_fill(loads: DataFrame) -> DataFrame:
    """Forward-fill each ticker's last positive close over every trading day in its history.

    `source_dt` is the date of that close, and `stale_days` is its age in trading days. Each bar is
    exploded into the dates up to the next bar, which avoids a cross join with the calendar.
    """
    calendar = build_trading_calendar(loads)
    valid_close = F.when(F.col("close") > 0, F.struct("close", "dt", "day"))
    last_day = F.coalesce(
        F.lead("day").over(date_ordered_window(TICKER_KEY)) - 1, "day"
    )
    fill_ranges = (
        get_latest_bars(loads.select(*CLOSE_COLUMNS))
        .join(calendar, "dt")
        .select(
            "ticker",
            F.sequence("day", last_day).alias("days"),
            F.last(valid_close, ignorenulls=True)
            .over(cumulative_window(TICKER_KEY))
            .alias("source"),
        )
    )
    filled = fill_ranges.select("ticker", F.explode("days").alias("day"), "source")
    return filled.join(calendar, "day").select(
        *BAR_KEY,
        "source.close",
        F.col("source.dt").alias("source_dt"),
        (F.col("day") - F.col("source.day")).cast("long").alias("stale_days"),
    )
