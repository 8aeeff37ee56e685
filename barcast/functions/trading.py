"""Column expressions for price returns and the profit of trading on return forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.numbers import null_to_zero

# Position size per unit of forecast return: a 1% forecast gives a position of one unit.
BET_SCALE = 100.0


def trailing_return(prev_price: Column, price: Column) -> Column:
    """Compute the return from `prev_price` to `price`; null unless `prev_price` is positive."""
    return F.when(prev_price > 0, (price - prev_price) / prev_price)


def forward_return(price: Column, next_price: Column) -> Column:
    """Compute the return from `price` to `next_price`.

    The result is null unless `next_price` is positive and `price` is nonzero, so that a price
    that drops to zero never produces a label.
    """
    return F.when(next_price > 0, F.try_divide(next_price - price, price))


def signal_to_position(signal: Column) -> Column:
    """Map a forecast to a position: 1 (long), -1 (short), or 0 (flat) if it is zero or null."""
    return F.when(signal > 0, 1).when(signal < 0, -1).otherwise(0)


def trade_profit(position: Column, ret: Column) -> Column:
    """Compute `position * ret`: 0 when flat, and null when an open position's return is null."""
    return F.when(position == 0, 0.0).otherwise(position * ret)


def sized_return(scale: float = BET_SCALE) -> Column:
    """Scale `ret` by an uncapped position size proportional to the row's absolute `prediction`."""
    return F.col("ret") * scale * F.abs("prediction")


def rule_profits() -> dict[str, Column]:
    """Compute each rule's daily profit from `stance`, `ret` and `prediction`; nulls become 0."""
    position, ret = F.col("stance"), F.col("ret")
    return {
        "follow": null_to_zero(trade_profit(position, ret)),
        "fade": null_to_zero(trade_profit(-position, ret)),
        "sized": null_to_zero(trade_profit(-position, sized_return())),
        "hold": null_to_zero(ret),
    }
