"""Backtest trading strategies on each run's predictions. Profits are summed, not compounded.

By default each row trades on the previous row's prediction (`signal_lag=1`). Use `signal_lag=0`
when predictions are already aligned with the returns they forecast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import denoised_columns, finite_columns, null_to_zero
from barcast.functions.statistics import is_non_constant
from barcast.functions.times import (
    date_ordered_window,
    cumulative_window,
    full_series_window,
)
from barcast.functions.trading import (
    BET_SCALE,
    rule_profits,
    sized_return,
    signal_to_position,
    trade_profit,
)
from barcast.operators.runs import with_trade_position
from barcast.schemas import BAR_KEY, RUN_KEY, TICKER_KEY

TRADING_DAYS_PER_YEAR = 252
COST_PER_UNIT_TRADED = 0.0005
BASIS_POINTS = 10_000


def compute_cumulative_curves(
    runs: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Add `cum_actual` and `cum_predict`, the cumulative sums of `ret` and `prediction` by date.

    The sums ignore nulls and are null until the first non-null value.
    """
    return _with_cumulative_curves(runs, keys, {})


def pnl_follow(
    runs: DataFrame, keys: Sequence[str] = RUN_KEY, signal_lag: int = 1
) -> DataFrame:
    """Add the cumulative curves and the `cum_profit` of trading one unit with the forecast."""
    profit = trade_profit(F.col("stance"), F.col("ret"))
    return _with_cumulative_curves(runs, keys, {"cum_profit": profit}, signal_lag)


def pnl_fade(
    runs: DataFrame, keys: Sequence[str] = RUN_KEY, signal_lag: int = 1
) -> DataFrame:
    """Add the cumulative curves and the `cum_profit` of trading one unit against the forecast."""
    return compute_fade_curves(runs, keys, signal_lag).drop("cum_sized_profit")


def pnl_sized(
    runs: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    signal_lag: int = 1,
    scale: float = BET_SCALE,
) -> DataFrame:
    """Like `pnl_fade`, with a position size of `scale` times the current prediction's magnitude."""
    curves = compute_fade_curves(runs, keys, signal_lag, scale).drop("cum_profit")
    return curves.withColumnRenamed("cum_sized_profit", "cum_profit")


def compute_fade_curves(
    runs: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    signal_lag: int = 1,
    scale: float = BET_SCALE,
) -> DataFrame:
    """Compute both contrarian curves in one pass: `cum_profit` and `cum_sized_profit`."""
    profits = {
        "cum_profit": trade_profit(-F.col("stance"), F.col("ret")),
        "cum_sized_profit": trade_profit(-F.col("stance"), sized_return(scale)),
    }
    return _with_cumulative_curves(runs, keys, profits, signal_lag)


def compute_period_curves(runs: DataFrame, signal_lag: int = 1) -> DataFrame:
    """Compute the curves of all three trading rules independently for each run and `period`.

    The periods are `training`, which includes the validation rows, `test` and `unknown`.
    """
    split, keys = F.col("split"), [*RUN_KEY, "period"]
    period = F.when(split.isin("train", "validation"), "training").when(
        split == "test", "test"
    )
    profits = {
        "cum_follow": trade_profit(F.col("stance"), F.col("ret")),
        "cum_fade": trade_profit(-F.col("stance"), F.col("ret")),
        "cum_sized": trade_profit(-F.col("stance"), sized_return()),
    }
    runs_with_period = runs.withColumn("period", period.otherwise("unknown"))
    return select_curve_columns(
        _with_cumulative_curves(runs_with_period, keys, profits, signal_lag), keys
    )


def select_curve_columns(curves: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Select the keys, the date and the `cum_*` columns added by the operators above."""
    return curves.select(
        *keys, "dt", *[name for name in curves.columns if name.startswith("cum_")]
    )


def compute_realigned_profit(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute the profit of trading each prediction on its target date and at the default lag.

    Stored predictions are dated at the start of their window, which is lookback - 1 rows too early.
    Runs whose experiment does not have a single positive lookback are excluded.
    """
    lookbacks = (
        experiments.groupBy("experiment")
        .agg(
            F.min("lookback").alias("lookback"),
            is_non_constant(F.col("lookback")).alias("ambiguous"),
        )
        .filter(~F.col("ambiguous") & (F.col("lookback") >= 1))
    )

    def with_signal(row: Column, index: Column) -> Column:
        return row.withField(
            "signal", F.get("rows", index - F.col("lookback") + 1).prediction
        )

    # The `lag` offset cannot vary by experiment, so index into an array of the run's rows instead.
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("dt", "ret", "prediction"))
    ).alias("rows")
    run_arrays = (
        runs.repartition(*RUN_KEY)
        .groupBy(*RUN_KEY)
        .agg(sorted_rows)
        .join(lookbacks, "experiment")
    )
    signals = with_trade_position(
        run_arrays.select(*RUN_KEY, F.inline(F.transform("rows", with_signal)))
    )
    profit = null_to_zero(
        trade_profit(signal_to_position(F.col("signal")), F.col("ret"))
    )
    curves = signals.select(
        *RUN_KEY,
        "dt",
        "signal",
        profit.alias("profit"),
        F.sum(profit).over(cumulative_window(RUN_KEY)).alias("cum_profit"),
        F.sum(rule_profits()["follow"])
        .over(cumulative_window(RUN_KEY))
        .alias("cum_reported"),
    )
    return curves.withColumns(
        denoised_columns("signal", "profit", "cum_profit", "cum_reported")
    )


def compare_known_and_restated_profit(returns: DataFrame) -> DataFrame:
    """Compare the profit of following the previous bar's `known_ret` and its restated `ret`."""
    aliases = {"next_ret": "ret", "known_ret": "known_signal", "ret": "restated_signal"}
    curves = returns.select(
        *BAR_KEY, *[F.col(old).alias(new) for old, new in aliases.items()]
    )
    for signal_type in ("known", "restated"):
        position = signal_to_position(
            F.lag(f"{signal_type}_signal").over(date_ordered_window(TICKER_KEY))
        )
        daily_profits = curves.withColumn(
            "profit", null_to_zero(trade_profit(position, F.col("ret")))
        )
        curves = daily_profits.withColumn(
            f"cum_{signal_type}", F.sum("profit").over(cumulative_window(TICKER_KEY))
        )
    float_columns = [*aliases.values(), "cum_known", "cum_restated"]
    return curves.drop("profit").withColumns(denoised_columns(*float_columns))


def strategy_summary(runs: DataFrame) -> DataFrame:
    """Summarize profit, risk and winning days per run and rule (`follow`, `fade`, `sized`, `hold`)."""
    rules = rule_profits()
    # Unlike unpivot, explode lets the aggregate reuse the window's partitioning.
    profit_by_rule = F.map_from_arrays(F.lit(list(rules)), F.array(*rules.values()))
    daily_profits = with_trade_position(runs).select(
        *RUN_KEY, F.explode(profit_by_rule).alias("rule", "profit")
    )
    profit = F.col("profit")
    sharpe = TRADING_DAYS_PER_YEAR**0.5 * F.try_divide(
        F.avg(profit), F.stddev_samp(profit)
    )
    summary = daily_profits.groupBy(*RUN_KEY, "rule").agg(
        F.count("*").alias("days"),
        F.sum(profit).alias("total"),
        F.stddev_samp(profit).alias("volatility"),
        F.when(is_non_constant(profit), sharpe).alias("sharpe"),
        F.count_if(profit > 0).alias("winning_days"),
        F.count_if(profit < 0).alias("losing_days"),
    )
    return summary.withColumns(denoised_columns("total", "volatility", "sharpe"))


def compute_max_drawdowns(runs: DataFrame) -> DataFrame:
    """Compute each run's maximum `follow` drawdown, with its peak, trough and recovery dates.

    The curve is rounded to 9 decimal places so that floating-point error cannot hide a recovery.
    """
    curve, date = F.col("curve"), F.col("dt")
    earliest_first = (-F.unix_date(date)).alias("earliness")
    peak = F.max(F.struct(curve, earliest_first, date)).over(cumulative_window(RUN_KEY))
    drawdown = F.struct(
        (F.col("peak.curve") - curve).alias("depth"), earliest_first, date, "peak"
    )
    drawdowns = (
        with_trade_position(runs)
        .withColumn(
            "curve",
            F.round(
                F.sum(rule_profits()["follow"]).over(cumulative_window(RUN_KEY)), 9
            ),
        )
        .withColumn("peak", peak)
        .withColumn("worst", F.max(drawdown).over(full_series_window(RUN_KEY)))
    )
    max_drawdown = F.col("worst")
    has_drawdown = max_drawdown.depth > 0
    is_recovered = (
        has_drawdown & (date > max_drawdown.dt) & (curve >= max_drawdown.peak.curve)
    )
    return drawdowns.groupBy(*RUN_KEY).agg(
        F.max(max_drawdown.depth).alias("max_drawdown"),
        F.min(F.when(has_drawdown, max_drawdown.peak.dt)).alias("peak_dt"),
        F.min(F.when(has_drawdown, max_drawdown.dt)).alias("trough_dt"),
        F.min(F.when(is_recovered, date)).alias("recovery_dt"),
    )


def sweep_signal_lags(
    runs: DataFrame, max_lag: int = 5, thresholds_bp: Sequence[int] = (0, 10, 50)
) -> DataFrame:
    """Compute trades and profit per experiment, signal lag and signal threshold in basis points."""
    window = date_ordered_window(RUN_KEY)
    signals = F.array(
        *[F.lag("prediction", lag).over(window) for lag in range(max_lag + 1)]
    )
    scenarios = (
        runs.select("experiment", "ret", signals.alias("signals"))
        .select(
            "experiment", "ret", F.posexplode("signals").alias("signal_lag", "signal")
        )
        .withColumn("threshold_bp", F.explode(F.lit(list(thresholds_bp))))
    )
    exceeds_threshold = F.abs("signal") * BASIS_POINTS > F.col("threshold_bp")
    profit = F.when(
        exceeds_threshold, signal_to_position(F.col("signal")) * F.col("ret")
    )
    totals = scenarios.groupBy("experiment", "signal_lag", "threshold_bp").agg(
        F.count(profit).alias("trades"),
        F.count_if(profit > 0).alias("winners"),
        null_to_zero(F.sum(profit)).alias("total_profit"),
    )
    return totals.withColumns(denoised_columns("total_profit"))


def compute_profit_after_costs(
    runs: DataFrame, cost: float = COST_PER_UNIT_TRADED
) -> DataFrame:
    """Compute each run's `follow` profit, gross and net of a transaction cost per unit traded."""
    units_traded = F.abs(
        F.col("stance") - F.lag("stance", 1, 0).over(date_ordered_window(RUN_KEY))
    )
    totals = (
        with_trade_position(runs)
        .withColumn("traded", units_traded)
        .groupBy(*RUN_KEY)
        .agg(
            F.sum(rule_profits()["follow"]).alias("gross"),
            F.sum("traded").alias("turnover"),
        )
    )
    gross = F.col("gross")
    turnover = F.col("turnover")
    return totals.withColumns(
        {
            "net": gross - cost * turnover,
            "break_even_cost": F.try_divide(gross, turnover),
        }
    ).withColumns(denoised_columns("gross", "net", "break_even_cost"))


def aggregate_profit_by_period(runs: DataFrame) -> DataFrame:
    """Aggregate each experiment's returns and profits by month (`yyyy-MM`), year (`yyyy`) and `all`.

    Each run is pre-aggregated within its window partition, so tickers need no distinct count.
    """
    rules = rule_profits()
    rules_by_column = {
        "actual": "hold",
        "follow_profit": "follow",
        "sized_profit": "sized",
    }
    measures = {name: rules[rule] for name, rule in rules_by_column.items()}
    month = F.trunc("dt", "month").alias("month")
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    n_rows, *sums = [F.sum(name).alias(name) for name in ("n_rows", *measures)]
    return (
        with_trade_position(runs)
        .withColumns({"n_rows": F.lit(1), **measures})
        .groupBy(*RUN_KEY, month)
        .agg(n_rows, *sums)
        .withColumn("period", F.explode(F.array(*periods)))
        .groupBy(*RUN_KEY, "period")
        .agg(n_rows, *sums)
        .groupBy("experiment", "period")
        .agg(n_rows, F.count("*").alias("tickers"), *sums)
        .withColumns(denoised_columns(*measures))
    )


def compute_running_totals(runs: DataFrame) -> DataFrame:
    """Compute each run's totals to date and the next position implied by its last prediction."""
    rules = rule_profits()
    totals = (
        with_trade_position(runs)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.max("dt").alias("last_dt"),
            signal_to_position(F.max_by("prediction", "dt")).alias("next_stance"),
            F.sum(rules["hold"]).alias("cum_actual"),
            F.sum(rules["follow"]).alias("follow_profit"),
            F.sum(rules["sized"]).alias("sized_profit"),
        )
    )
    return totals.withColumns(
        denoised_columns("cum_actual", "follow_profit", "sized_profit")
    )


def update_running_totals(totals: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Incrementally update `compute_running_totals` output with rows after each run's `last_dt`."""
    # A seed row with a null return carries the last position to the first new row and adds no profit.
    seed_rows = totals.select(
        *RUN_KEY,
        F.col("last_dt").alias("dt"),
        F.col("next_stance").cast("double").alias("prediction"),
    )
    increments = compute_running_totals(
        new_rows.unionByName(seed_rows, allowMissingColumns=True)
    )
    sum_columns = ("cum_actual", "follow_profit", "sized_profit")
    combined = increments.unionByName(totals.withColumn("n_rows", F.col("n_rows") - 1))
    updated_totals = combined.groupBy(*RUN_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("last_dt").alias("last_dt"),
        F.max_by("next_stance", "last_dt").alias("next_stance"),
        *[F.sum(name).alias(name) for name in sum_columns],
    )
    return updated_totals.withColumns(denoised_columns(*sum_columns))


def _with_cumulative_curves(
    runs: DataFrame,
    keys: Sequence[str],
    profits: Mapping[str, Column],
    signal_lag: int = 1,
) -> DataFrame:
    measures = {
        "cum_actual": F.col("ret"),
        "cum_predict": F.col("prediction"),
        **profits,
    }
    window = date_ordered_window(keys)
    return (
        with_trade_position(
            runs.withColumns(finite_columns("ret", "prediction")), signal_lag, keys
        )
        .withColumns(
            {name: F.sum(measure).over(window) for name, measure in measures.items()}
        )
        .withColumns(denoised_columns(*measures))
        .drop("stance")
    )
