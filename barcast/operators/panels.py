"""Return panels: the returns of a fund's long-history members, pivoted to one array per date."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.operators.bars import get_tickers_traded_by
from barcast.operators.funds import FUND_DAY_KEY
from barcast.operators.samples import build_lookback_windows
from barcast.operators.skew import salted_join, join_lookup
from barcast.schemas import BAR_KEY, TICKER_KEY


def select_panel_features(
    members: DataFrame, loads: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return `fund, tickers`, a sorted array of each fund's members that had a bar by `cutoff`.

    The array is the panel's header, so it has the same length as a panel row.
    """
    eligible_members = join_lookup(
        members, get_tickers_traded_by(loads, cutoff), TICKER_KEY, "left_semi"
    )
    return eligible_members.groupBy("fund").agg(
        F.sort_array(F.collect_list("ticker")).alias("tickers")
    )


def build_return_panels(features: DataFrame, stock_returns: DataFrame) -> DataFrame:
    """Return `fund, dt, rets` for every date on which any of the fund's features has a bar.

    `rets` follows the order of the fund's `tickers`, with null where a return is missing.
    """
    feature_positions = features.select(
        "fund",
        F.size("tickers").alias("width"),
        F.posexplode("tickers").alias("slot", "ticker"),
    )
    entries = F.sort_array(F.collect_list(F.struct("slot", "ret"))).alias("cells")
    return (
        salted_join(feature_positions, stock_returns.select(*BAR_KEY, "ret"))
        .groupBy(*FUND_DAY_KEY)
        .agg(entries, F.max("width").alias("width"))
        .select(
            *FUND_DAY_KEY, _to_dense_array(F.col("cells"), F.col("width")).alias("rets")
        )
    )


def build_panel_windows(
    features: DataFrame, stock_returns: DataFrame, fund_returns: DataFrame, steps: int
) -> DataFrame:
    """Build lookback windows for each fund with features, labelled with the fund's next return.

    Every step of `x` holds the features' returns on that date. `build_lookback_windows` runs on
    dates only and the returns are joined afterwards, so no task sorts a wide fund's whole panel.
    """
    bars = fund_returns.select("ticker", "dt", "next_ret").toDF(*FUND_DAY_KEY, "label")
    bars_with_width = bars.join(
        features.select("fund", F.size("tickers").alias("width")), "fund"
    )
    windows = build_lookback_windows(
        bars_with_width.withColumn("x", F.array("dt")), steps, ["fund"]
    )
    panels = build_return_panels(features, stock_returns).withColumnRenamed(
        "dt", "step_dt"
    )
    rets = (
        F.coalesce("rets", _null_array(F.col("width")))
        .cast("array<float>")
        .alias("rets")
    )
    return (
        windows.withColumn("step_dt", F.explode("x"))
        .join(panels, ["fund", "step_dt"], "left")
        .groupBy(windows.drop("x", "width").columns)
        .agg(F.sort_array(F.collect_list(F.struct("step_dt", rets))).rets.alias("x"))
    )


def fill_missing_with_zero(windows: DataFrame) -> DataFrame:
    """Replace null feature returns with 0, so that one gap does not invalidate the window."""

    def fill_step(step: Column) -> Column:
        return F.transform(step, lambda ret: F.coalesce(ret, F.lit(0).cast("float")))

    return windows.withColumn("x", F.transform("x", fill_step))


def _to_dense_array(entries: Column, width: Column) -> Column:
    """Expand sorted sparse `slot, ret` entries to a null-padded array of `width`, in linear time."""

    def pad_before(entry: Column, index: Column) -> Column:
        previous_slot = F.coalesce(F.get(entries, index - 1).slot, F.lit(-1))
        return F.concat(_null_array(entry.slot - previous_slot - 1), F.array(entry.ret))

    trailing_nulls = _null_array(width - F.element_at(entries, -1).slot - 1)
    padded = F.concat(F.flatten(F.transform(entries, pad_before)), trailing_nulls)
    return F.when(F.size(entries) == width, entries.ret).otherwise(padded)


def _null_array(length: Column) -> Column:
    return F.array_repeat(F.lit(None).cast("double"), length)
