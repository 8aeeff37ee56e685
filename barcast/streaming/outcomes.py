"""Streaming queries that track forecast profit and accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.statistics import squared_error
from barcast.functions.trading import signal_to_position
from barcast.operators.backtest import update_running_totals, compute_running_totals
from barcast.operators.runs import clean_runs
from barcast.operators.scores import current_scores
from barcast.schemas import CLOSE_COLUMNS, RUN_KEY, SCORE_KEY, TICKER_MONTH_KEY
from barcast.scratch import materialize
from barcast.session import run_concurrently
from barcast.sources.monthly import months_in, read_months, upsert_by_month, with_month
from barcast.sources.return_table import ReturnTable
from barcast.sources.tables import Warehouse
from barcast.streaming.batches import for_each_batch

MAX_PUSHDOWN_RUNS = 10_000


def maintain_running_profit(
    predictions: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each run's totals and next position in `running_profit`.

    One row per run is enough state to process in-order rows incrementally. A late row changes the
    position of the row after it, so only the affected run is recomputed from `running_rows`. A
    replayed batch is treated as late data.
    """
    totals_table = warehouse.table("running_profit")
    history_table = warehouse.table("running_rows")
    run_key = list(RUN_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        new_rows = materialize(
            clean_runs(batch_df.select(*RUN_KEY, "dt", "ret", "prediction"))
        )
        history_table.append(new_rows.sortWithinPartitions("ticker"))
        if not totals_table.exists():
            totals_table.replace(compute_running_totals(new_rows))
            return
        existing_totals = materialize(
            totals_table.read().join(
                new_rows.select(run_key).distinct(), run_key, "left_semi"
            )
        )
        late_rows = new_rows.join(existing_totals, run_key).filter(
            F.col("dt") <= F.col("last_dt")
        )
        late_runs = materialize(late_rows.select(run_key).distinct())
        updated_totals = update_running_totals(
            *(
                df.join(late_runs, run_key, "left_anti")
                for df in (existing_totals, new_rows)
            )
        )
        if tickers := [
            ticker
            for (ticker,) in late_runs.select("ticker").take(MAX_PUSHDOWN_RUNS + 1)
        ]:
            history_df = history_table.read()
            if len(tickers) <= MAX_PUSHDOWN_RUNS:
                # Files are sorted by ticker, so predicate pushdown skips unrelated row groups.
                history_df = history_df.filter(F.col("ticker").isin(tickers))
            late_run_history = clean_runs(
                history_df.join(late_runs, run_key, "left_semi")
            )
            updated_totals = updated_totals.unionByName(
                compute_running_totals(late_run_history)
            )
        totals_table.upsert(updated_totals, RUN_KEY)

    return for_each_batch(predictions, warehouse, "running_profit", process_batch)


def maintain_outcomes(
    scores: DataFrame, bar_loads: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain settled forecasts, MSE and hits per experiment and month in `monthly_outcomes`.

    A score is settled once its realized return is known. Scores and bars may arrive in any order,
    and both may be corrected. Each batch updates `outcome_scores` and `outcome_returns`, recomputes
    the affected ticker-months in `ticker_outcomes`, and re-aggregates those months. No other month
    of any table is read. Totals are never adjusted by subtraction, so floating-point error does not
    accumulate.
    """
    scores_table = warehouse.table("outcome_scores")
    returns_table = ReturnTable(warehouse, "outcome_returns")
    ticker_table = warehouse.table("ticker_outcomes")
    monthly_table = warehouse.table("monthly_outcomes")

    def process_batch(batch_df: DataFrame) -> None:
        new_scores = batch_df.dropna(subset="score").select("score.*")
        new_bars = batch_df.dropna(subset="bar").select("bar.*")
        latest_scores = with_month(
            current_scores(new_scores).drop("versions"), "end_dt"
        )
        # A bar also settles the previous bar's scores, which may fall in an earlier month.
        bar_months = returns_table.months_around(new_bars)
        affected_keys, *_ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                bar_months.union(latest_scores.select(*TICKER_MONTH_KEY)).distinct()
            ),
            lambda: upsert_by_month(
                scores_table, latest_scores, SCORE_KEY, precedence=["score_id"]
            ),
            lambda: returns_table.apply(new_bars, bar_months),
        )
        months = months_in(affected_keys)
        outcomes = _compute_ticker_month_outcomes(
            read_months(scores_table, months),
            read_months(returns_table.table, months),
            affected_keys,
        )
        upsert_by_month(ticker_table, outcomes, RUN_KEY)
        monthly_table.upsert(
            _aggregate_monthly_outcomes(read_months(ticker_table, months)),
            ["experiment", "month_start"],
        )

    bars = bar_loads.select(F.struct(*CLOSE_COLUMNS).alias("bar"))
    combined_df = scores.select(F.struct("*").alias("score")).unionByName(
        bars, allowMissingColumns=True
    )
    return for_each_batch(combined_df, warehouse, "monthly_outcomes", process_batch)


def _compute_ticker_month_outcomes(
    scores: DataFrame, returns: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    labels = returns.select(*TICKER_MONTH_KEY, "dt", F.col("next_ret").alias("ret"))
    is_hit = (
        signal_to_position(F.col("prediction")) * signal_to_position(F.col("ret")) > 0
    )
    return (
        scores.withColumnRenamed("end_dt", "dt")
        .join(affected_keys, list(TICKER_MONTH_KEY), "left_semi")
        .join(labels, [*TICKER_MONTH_KEY, "dt"], "left")
        .groupBy(*RUN_KEY, "month_start")
        .agg(
            F.count(squared_error()).alias("settled"),
            F.count_if(squared_error().isNull()).alias("unsettled"),
            F.sum(squared_error()).alias("error"),
            F.count_if(is_hit).alias("hits"),
        )
    )


def _aggregate_monthly_outcomes(ticker_outcomes: DataFrame) -> DataFrame:
    return ticker_outcomes.groupBy("experiment", "month_start").agg(
        F.sum("settled").alias("settled"),
        F.sum("unsettled").alias("unsettled"),
        F.try_divide(F.sum("error"), F.sum("settled")).alias("mse"),
        F.sum("hits").alias("hits"),
    )
