"""Literal columns built from small Python configuration values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys and values of the given SQL type. It may be empty."""
    keys = F.lit(list(entries)).cast("array<string>")
    return F.map_from_arrays(
        keys, F.lit(list(entries.values())).cast(f"array<{value_type}>")
    )
