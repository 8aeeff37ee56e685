"""Column expressions for handling NaN, infinities, nulls and floating-point rounding error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_FLOOR = 1e-12


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise treat NaN as above zero."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_columns(*col_names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces non-finite values in the columns with null."""
    return {name: finite_or_null(F.col(name)) for name in col_names}


def denoised_columns(*col_names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that zeroes cancellation error smaller than `NOISE_FLOOR`."""
    return {
        name: F.when(F.abs(name) < NOISE_FLOOR, 0.0).otherwise(F.col(name))
        for name in col_names
    }


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_significant(value: Column, digits: int = 12) -> Column:
    """Round to `digits` significant digits, so sums compare equal regardless of summation order."""
    return F.format_string(f"%.{digits - 1}e", value).cast("double")
