"""Daily and next-day returns for bars with one row per series and date."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import finite_or_null
from barcast.functions.times import date_ordered_window, cumulative_window, utc_date
from barcast.functions.trading import trailing_return, forward_return
from barcast.operators.bars import get_latest_bars, clean_loads, get_tickers_traded_by
from barcast.operators.series import filter_date_range
from barcast.schemas import BAR_KEY, CLOSE_COLUMNS, TICKER_KEY

ADJUSTMENT_THRESHOLD = 0.001


def with_returns(
    bars: DataFrame, price_col: str = "close", keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add `ret`, the return from the previous bar, and `next_ret`, the return to the next bar.

    Adjacent bars are used regardless of date gaps. Null prices are not skipped, and non-finite
    prices are treated as null.
    """
    window = date_ordered_window(keys)
    price = finite_or_null(F.col(price_col))
    adjacent_prices = {
        "_previous": F.lag(price).over(window),
        "_next": F.lead(price).over(window),
    }
    returns = {
        "ret": trailing_return(F.col("_previous"), price),
        "next_ret": forward_return(price, F.col("_next")),
    }
    return bars.withColumns(adjacent_prices).withColumns(returns).drop(*adjacent_prices)


def simple_returns(
    bars: DataFrame, price_col: str = "close", keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Compute trailing returns as `dt, *keys, ret`. The first bar of a series has a null `ret`."""
    return with_returns(bars, price_col, keys).select("dt", *keys, "ret")


def compute_next_returns(
    bars: DataFrame, price_col: str = "close", keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Compute forward returns as `dt, *keys, ret`. The last bar of a series has a null `ret`."""
    return with_returns(bars, price_col, keys).select(
        "dt", *keys, F.col("next_ret").alias("ret")
    )


def compute_current_returns(loads: DataFrame) -> DataFrame:
    """Compute `ticker, dt, ret, next_ret` from the latest version of each loaded bar."""
    closes = get_latest_bars(loads.select(*CLOSE_COLUMNS))
    return with_returns(closes).select(*BAR_KEY, "ret", "next_ret")


def compute_point_in_time_returns(loads: DataFrame) -> DataFrame:
    """Compute current returns plus `known_ret`, which uses only versions loaded by that UTC day.

    A version can be a later day's previous bar once it is loaded and its date has passed. The
    latest versions per day are found by aggregation, so the calendar bounds the rows sorted per
    ticker. Only late-arriving versions are duplicated: once under their own date, and once under
    their arrival date as `arrived`.
    """
    dt, load_date = F.col("dt"), utc_date("loaded_at")
    is_on_time = F.coalesce(load_date <= dt, F.lit(False))
    effective_dates = F.when(is_on_time, F.array(dt)).otherwise(
        F.array(dt, F.greatest(load_date, dt + 1))
    )
    is_bar_date = F.col("day") == dt
    version_cols = ("bar_id", "close")
    daily_versions = (
        clean_loads(loads)
        .withColumn("day", F.explode(effective_dates))
        .groupBy("ticker", "day")
        .agg(
            F.max(F.when(is_on_time, F.struct(*version_cols))).alias("known"),
            F.max(F.when(is_bar_date & ~is_on_time, F.struct(*version_cols))).alias(
                "late"
            ),
            F.max(F.when(~is_bar_date, F.struct("dt", *version_cols))).alias("arrived"),
        )
        .withColumnRenamed("day", "dt")
    )
    preceding_window = date_ordered_window(TICKER_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    known_bar = F.when(F.col("known").isNotNull(), F.struct("dt", "known.*"))
    bars = (
        daily_versions.withColumn(
            "arrived", F.max("arrived").over(cumulative_window(TICKER_KEY))
        )
        .withColumn(
            "earlier", F.greatest("arrived", F.max(known_bar).over(preceding_window))
        )
        .withColumn("restated", F.greatest("known", "late"))
        .dropna(subset="restated")
        .withColumn("close", F.col("restated.close"))
    )
    known_ret = trailing_return(F.col("earlier.close"), F.col("known.close")).alias(
        "known_ret"
    )
    return with_returns(bars).select(*BAR_KEY, "ret", "next_ret", known_ret)


def filter_by_history(
    returns: DataFrame, bars: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Keep the returns after `cutoff` for tickers that had a bar by that date."""
    return filter_date_range(returns, after=cutoff).join(
        get_tickers_traded_by(bars, cutoff), "ticker", "left_semi"
    )


def detect_adjustment_events(
    bars: DataFrame, threshold: float = ADJUSTMENT_THRESHOLD
) -> DataFrame:
    """Return the bars whose adjusted and unadjusted returns differ by more than `threshold`."""
    adjusted = with_returns(bars, "adj_close").withColumnRenamed("ret", "adj_ret")
    gap = (F.col("adj_ret") - F.col("ret")).alias("gap")
    comparison = with_returns(adjusted).select(*BAR_KEY, "ret", "adj_ret", gap)
    return comparison.filter(F.abs("gap") > threshold)


def compute_linked_returns(loads: DataFrame) -> DataFrame:
    """Compute returns with the columns `compute_return_upserts` needs for incremental updates.

    Each row includes its `bar_id` and `close`, and the dates of the adjacent bars as `previous_dt`
    and `next_dt`.
    """
    return _with_linked_returns(get_latest_bars(loads.select(*CLOSE_COLUMNS)))


def compute_return_upserts(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the upserts that make `stored` equal `compute_linked_returns` over all loads so far.

    `stored` can be any subset of the table that covers the loaded dates and their adjacent bars.
    `change` is `new` for an insert, `changed` if a return differs, or `same` if only the tracking
    columns differ. Loads already applied to `stored` produce no rows.
    """
    incoming = get_latest_bars(loads.select(*CLOSE_COLUMNS))
    value_cols = [name for name in stored.columns if name not in BAR_KEY]
    existing = stored.select(*BAR_KEY, F.struct(*value_cols).alias("old"))

    old = F.col("old")
    is_newer = old.isNull() | (F.col("bar_id") > old.bar_id)
    merged = existing.join(incoming, list(BAR_KEY), "full").withColumns(
        {
            name: F.when(is_newer, F.col(name)).otherwise(old[name])
            for name in ("bar_id", "close")
        }
    )
    # New bars can only narrow a date gap. If an adjacent bar was not read, keep the stored values.
    at_start = F.col("previous_dt").isNull() | (F.col("previous_dt") < old.previous_dt)
    at_end = F.col("next_dt").isNull() | (F.col("next_dt") > old.next_dt)
    boundary_conditions = {
        "ret": at_start,
        "previous_dt": at_start,
        "next_ret": at_end,
        "next_dt": at_end,
    }
    recomputed = _with_linked_returns(merged).withColumns(
        {
            name: F.when(at_boundary, old[name]).otherwise(F.col(name))
            for name, at_boundary in boundary_conditions.items()
        }
    )

    returns_unchanged = old.ret.eqNullSafe(F.col("ret")) & old.next_ret.eqNullSafe(
        F.col("next_ret")
    )
    change_type = (
        F.when(old.isNull(), "new").when(returns_unchanged, "same").otherwise("changed")
    )
    upserts = recomputed.filter(~old.eqNullSafe(F.struct(*value_cols)))
    return upserts.select(*stored.columns, change_type.alias("change"))


def _with_linked_returns(bars: DataFrame) -> DataFrame:
    window = date_ordered_window(TICKER_KEY)
    adjacent_dates = {
        "previous_dt": F.lag("dt").over(window),
        "next_dt": F.lead("dt").over(window),
    }
    return with_returns(bars.withColumns(adjacent_dates))
