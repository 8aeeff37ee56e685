"""Aggregates and error metrics. Constant input yields null, not rounding noise or an exception."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(value: Column) -> Column:
    """Aggregate: whether any values differ. This is exact, unlike comparing a variance to zero."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over non-null pairs; null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr),
    )


def squared_error(forecast: Column | None = None) -> Column:
    """Return the squared error of `forecast` (default: `prediction`) against the actual `ret`."""
    error = (F.col("prediction") if forecast is None else forecast) - F.col("ret")
    return error * error
