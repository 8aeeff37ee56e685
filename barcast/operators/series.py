"""Filter, sort and deduplicate keyed time series."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.skew import join_lookup
from barcast.schemas import TICKER_KEY


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so partial aggregation reduces each key to one row per
    task before the shuffle, however many versions it has.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # One aggregate per column allows column pruning and hash aggregation.
        return df.groupBy(*keys).agg(
            *[F.max_by(name, *order_by).alias(name) for name in value_cols]
        )
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "_winner.*")


def filter_date_range(
    df: DataFrame,
    after: datetime.date | None = None,
    before: datetime.date | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows dated strictly between the bounds, optionally selecting only `columns`."""
    if after is not None:
        df = df.filter(F.col("dt") > after)
    if before is not None:
        df = df.filter(F.col("dt") < before)
    return df.select(*columns) if columns else df


def select_symbols(df: DataFrame, symbols: DataFrame | Sequence[str]) -> DataFrame:
    """Keep the rows whose ticker exactly matches one of `symbols`, ignoring duplicate symbols."""
    if isinstance(symbols, DataFrame):
        return join_lookup(
            df, symbols.select("ticker").distinct(), TICKER_KEY, "left_semi"
        )
    return df.filter(F.col("ticker").isin(list(symbols)))


def sort_series(
    df: DataFrame, by: str = "dt", keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Sort globally by `keys` and then `by`, nulls last. Apply this as the final step."""
    return df.orderBy(*[F.asc_nulls_last(name) for name in (*keys, by)])
