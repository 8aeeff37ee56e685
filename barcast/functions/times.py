"""Date-ordered window specs, and UTC truncation that is independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def date_ordered_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window over each series in date order. Offsets count rows, not calendar days."""
    return Window.partitionBy(*partition_keys).orderBy("dt")


def cumulative_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window from the first row of each series through the current row."""
    return date_ordered_window(partition_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window over all rows of each series that shares `date_ordered_window`'s sort."""
    return date_ordered_window(partition_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )
