"""Deduplication, revision history, data quality checks and coverage for loaded bars.

`loaded_bars` is an append-only bar table in which `bar_id` gives the load order. It may contain
multiple versions of a bar, null keys and non-finite numbers.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import finite_columns
from barcast.functions.times import date_ordered_window
from barcast.functions.trading import trailing_return
from barcast.operators.ranking import with_offset_value
from barcast.operators.series import get_latest_per_key
from barcast.operators.skew import (
    MAX_GROUP_ROWS,
    transform_by_group_size,
    find_large_groups,
    join_lookup,
)
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS, TICKER_KEY


def clean_loads(loaded_bars: DataFrame) -> DataFrame:
    """Drop rows with a null ticker or date, and replace non-finite numbers with null."""
    has_key = F.col("ticker").isNotNull() & F.col("dt").isNotNull()
    value_columns = [name for name in BAR_VALUE_COLUMNS if name in loaded_bars.columns]
    return loaded_bars.filter(has_key).withColumns(finite_columns(*value_columns))


def get_latest_bars(loaded_bars: DataFrame) -> DataFrame:
    """Deduplicate to one row per ticker and date, keeping the most recently loaded version."""
    return get_latest_per_key(clean_loads(loaded_bars), BAR_KEY, ["bar_id"])


def get_distinct_bar_dates(loaded_bars: DataFrame) -> DataFrame:
    """Return the distinct `ticker, dt` pairs that have a bar, regardless of its prices."""
    return clean_loads(loaded_bars.select(*BAR_KEY)).distinct()


def get_ticker_date_ranges(loaded_bars: DataFrame) -> DataFrame:
    """Return each ticker's earliest date, latest date and number of distinct dates."""
    bar_dates = (
        loaded_bars.filter(F.col("ticker").isNotNull()).select(*BAR_KEY).distinct()
    )
    return bar_dates.groupBy("ticker").agg(
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
        F.count("dt").alias("bar_days"),
    )


def get_tickers_traded_by(loaded_bars: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return the tickers whose first bar is on or before `cutoff`. Later bars are not read."""
    return (
        clean_loads(loaded_bars)
        .filter(F.col("dt") <= cutoff)
        .select("ticker")
        .distinct()
    )


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample to one bar per ticker and calendar month, with the return since the previous one."""

    def date_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("dt"))

    monthly_bars = bars.groupBy("ticker", F.trunc("dt", "month").alias("dt")).agg(
        F.count("*").alias("days"),
        F.min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", date_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.max_by("adj_close", date_if_not_null("adj_close")).alias("adj_close"),
    )
    return (
        monthly_bars.withColumn(
            "previous", F.lag("close").over(date_ordered_window(TICKER_KEY))
        )
        .select(
            *monthly_bars.columns,
            trailing_return(F.col("previous"), F.col("close")).alias("ret"),
        )
        .withColumnRenamed("dt", "month_start")
    )


def build_revision_history(
    loaded_bars: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with versions numbered from 1 and validity periods.

    A reload with unchanged values does not create a version. To handle skew, a ticker with more
    than `max_group_rows` rows is split across tasks, even within a single bar.
    """

    def build_versions(df: DataFrame, split: bool) -> DataFrame:
        with_previous = with_offset_value(df, BAR_KEY, ["bar_id"], "values", -1, split)
        changes = with_previous.filter(~F.col("values").eqNullSafe(F.col("neighbour")))
        with_valid_to = with_offset_value(
            changes.select(df.columns), BAR_KEY, ["bar_id"], "loaded_at", 1, split
        )
        return with_valid_to.select(
            *BAR_KEY,
            (F.col("position") + 1).cast("int").alias("version"),
            "values.*",
            F.col("loaded_at").alias("valid_from"),
            F.col("neighbour").alias("valid_to"),
        )

    values_struct = F.struct(*BAR_VALUE_COLUMNS).alias("values")
    bars = clean_loads(loaded_bars).select(
        *BAR_KEY, "bar_id", "loaded_at", values_struct
    )
    return transform_by_group_size(
        bars, find_large_groups(bars, TICKER_KEY, max_group_rows), build_versions
    )


def get_bars_as_of(history: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return a point-in-time snapshot of `build_revision_history` output at `as_of`."""
    is_expired = F.coalesce(F.col("valid_to") <= as_of, F.lit(False))
    valid_versions = history.filter((F.col("valid_from") <= as_of) & ~is_expired)
    # Validity periods can overlap when load timestamps are out of order; keep the latest version.
    return get_latest_per_key(
        valid_versions.drop("valid_from", "valid_to"), BAR_KEY, ["version"]
    )


def find_quality_violations(loaded_bars: DataFrame) -> DataFrame:
    """Return one row per loaded bar and violated `rule`. A comparison with null is no violation."""
    high, low = F.col("high"), F.col("low")
    rules = {
        "null_key": F.col("ticker").isNull() | F.col("dt").isNull(),
        "missing_close": F.col("close").isNull(),
        "nonpositive_price": F.least("open", "high", "low", "close", "adj_close") <= 0,
        "high_below_low": high < low,
        "outside_range": (F.greatest("open", "close") > high)
        | (F.least("open", "close") < low),
        "no_volume": F.col("volume").isNull() | (F.col("volume") <= 0),
    }
    violated_rules = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    value_violations = (
        loaded_bars.withColumns(finite_columns(*BAR_VALUE_COLUMNS))
        .select("bar_id", F.explode(violated_rules).alias("rule"), *BAR_KEY)
        .dropna(subset="rule")
    )
    return value_violations.unionByName(
        _find_superseded_bars(loaded_bars).withColumn("rule", F.lit("superseded"))
    )


def symbol_coverage(
    symbols: DataFrame, raw_lines: DataFrame, loaded_bars: DataFrame
) -> DataFrame:
    """Return fund, download and bar-day counts and a coverage status for each ticker in any input."""
    fund_counts = symbols.groupBy("ticker").agg(F.count_distinct("fund").alias("funds"))
    download_counts = raw_lines.groupBy("ticker").agg(
        F.count_distinct("fetch_id").alias("downloads")
    )
    bar_stats = get_ticker_date_ranges(loaded_bars).select(
        "ticker", "bar_days", F.col("max_dt").alias("last_dt")
    )
    coverage = fund_counts.join(download_counts, "ticker", "full").join(
        bar_stats, "ticker", "full"
    )
    latest_date = clean_loads(loaded_bars).agg(F.max("dt")).scalar()
    status = (
        F.when(F.col("funds").isNull(), "unlisted")
        .when(F.col("last_dt").isNull() & F.col("downloads").isNull(), "missing")
        .when(F.col("last_dt").isNull(), "not_loaded")
        .when(F.col("last_dt") < latest_date, "stale")
        .otherwise("current")
    )
    return coverage.dropna(subset="ticker").withColumn("status", status).fillna(0)


def _find_superseded_bars(loaded_bars: DataFrame) -> DataFrame:
    """Return the rows superseded by a later load. Only the few duplicate keys are joined back."""
    bar_keys = clean_loads(loaded_bars.select("bar_id", *BAR_KEY))
    duplicate_keys = (
        bar_keys.groupBy(*BAR_KEY)
        .agg(F.max("bar_id").alias("newest_id"), F.count("*").alias("loads"))
        .filter(F.col("loads") > 1)
    )
    superseded = join_lookup(bar_keys, duplicate_keys, BAR_KEY).filter(
        F.col("bar_id") < F.col("newest_id")
    )
    return superseded.select(bar_keys.columns)
