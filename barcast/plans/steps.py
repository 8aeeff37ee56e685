"""Jobs that run individual pipeline steps, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.forecasting import experiments, fit, score
from barcast.forecasting.presets import PRESETS
from barcast.operators import backtest, reshape, returns, samples, series
from barcast.operators.bars import get_latest_bars
from barcast.operators.quotes import unusable_lines, winning_quotes
from barcast.operators.runs import deduplicate_predictions
from barcast.plans import common
from barcast.plans.returns import fund_return_tables
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS, RUN_KEY
from barcast.scratch import materialize, create_scratch_folder
from barcast.sources import bar_csv, quote_files, results
from barcast.sources.inputs import read_input
from barcast.sources.tables import Warehouse

FIVE_DAY_SETTINGS = PRESETS["five_day"]

INPUTS_AND_LABELS_SQL = """
SELECT ticker, dt, inputs.ret, labels.ret AS label
FROM fund_returns AS inputs JOIN fund_next_day_returns AS labels USING (ticker, dt)
"""


def ingest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Restore the archived downloads to files and parse every quote into a typed bar.

    Invalid lines are written to `unusable_lines` with reasons; with `strict` they also fail the job.
    """
    landing_dir = f"{create_scratch_folder(spark)}/quotes"
    line_break = quote_files.RESTORED_LINE_BREAK
    quote_files.write_quote_files(
        read_input(spark, data_dir, "quote_lines"), landing_dir
    )
    invalid_lines = unusable_lines(
        quote_files.read_quote_files(spark, landing_dir, line_break)
    )
    Warehouse(spark, out_dir).replace_table(invalid_lines, "unusable_lines")
    return quote_files.ingest_quotes(spark, landing_dir, strict, line_break)


def write_bars_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest stock bars to a CSV buffer, append the fund bars, and read it back."""
    buffer_path = Warehouse(spark, out_dir).path_of("bar_buffer")
    bar_csv.write_bars_csv(_bars(spark, data_dir, "component_bars"), buffer_path)
    bar_csv.write_bars_csv(
        _bars(spark, data_dir, "fund_bars"), buffer_path, append=True
    )
    return bar_csv.read_bars_csv(spark, buffer_path)


def read_bars_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed's deduplicated quotes to a CSV buffer and bulk-load it as typed bars."""
    buffer_path = Warehouse(spark, out_dir).path_of("winning_quote_buffer")
    bar_csv.write_bars_csv(
        winning_quotes(read_input(spark, data_dir, "quote_lines")), buffer_path
    )
    return bar_csv.read_bars_csv(spark, buffer_path)


def replace_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create or overwrite the `bars` table with the latest stock bars."""
    bars = _bars(spark, data_dir, "component_bars")
    return Warehouse(spark, out_dir).replace_table(bars, "bars")


def read_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sql: str = INPUTS_AND_LABELS_SQL,
) -> DataFrame:
    """Write the fund return tables and run `sql` on them; the default joins inputs to labels."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.replace_tables(
        fund_return_tables(read_input(spark, data_dir, "fund_bars"))
    )
    return warehouse.read_query(sql)


def write_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stored predictions outside the test split, as one table per experiment."""
    results_path = Warehouse(spark, out_dir).path_of("results")
    in_sample = common.load_stored_runs(spark, data_dir).filter(
        ~F.col("split").eqNullSafe("test")
    )
    results.write_predictions(in_sample, results_path)
    return results.read_predictions(spark, results_path)


def select_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest stock bars to the tickers in `symbols`."""
    symbols = read_input(spark, data_dir, "symbols")
    return series.select_symbols(_bars(spark, data_dir, "component_bars"), symbols)


def simple_returns(
    spark: SparkSession, data_dir: str, price: str = "close"
) -> DataFrame:
    """Compute each stock bar's return from the previous bar."""
    return returns.simple_returns(_bars(spark, data_dir, "component_bars"), price)


def next_returns(spark: SparkSession, data_dir: str, price: str = "close") -> DataFrame:
    """Compute each stock bar's forward return to the next bar."""
    return returns.compute_next_returns(_bars(spark, data_dir, "component_bars"), price)


def slice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fund returns to the study period, excluding both bounds."""
    daily_returns = returns.simple_returns(_bars(spark, data_dir, "fund_bars"))
    return series.filter_date_range(
        daily_returns, common.STUDY_AFTER, common.STUDY_BEFORE
    )


def filter_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep returns after the history cutoff, for funds that were already trading by that date."""
    raw_bars = read_input(spark, data_dir, "fund_bars")
    daily_returns = returns.simple_returns(get_latest_bars(raw_bars))
    return returns.filter_by_history(daily_returns, raw_bars, common.HISTORY_CUTOFF)


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored predictions to one row per ticker and date, one column per experiment."""
    experiment_names = reshape.pivot_names(
        read_input(spark, data_dir, "stored_predictions"), "experiment"
    )
    runs = common.load_stored_runs(spark, data_dir)
    return reshape.pivot_wide(
        runs, experiment_names, BAR_KEY, by="experiment", value="prediction"
    )


def to_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each fund return in the study period into a one-step, one-feature model input."""
    return samples.to_sequences(slice_dates(spark, data_dir), ["ret"]).select(
        *BAR_KEY, "x"
    )


def lookback_windows(
    spark: SparkSession, data_dir: str, lookback: int = 2
) -> DataFrame:
    """Build sliding windows over each fund's daily returns in the study period."""
    windows = samples.build_lookback_windows(to_sequences(spark, data_dir), lookback)
    return windows.select(
        *BAR_KEY, "start_dt", "lookback", "series_rows", "row_index", "x"
    )


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each two-day window of fund returns with the next-day return of its end date."""
    labels = returns.compute_next_returns(_bars(spark, data_dir, "fund_bars"))
    return samples.align_labels(
        lookback_windows(spark, data_dir).select(*BAR_KEY, "x"), labels
    )


def validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the funds' two-day windows by time, using the last 10% of training for validation."""
    split_df = samples.chronological_split(lookback_windows(spark, data_dir))
    return samples.split_validation_tail(split_df).select(*BAR_KEY, "split")


def fit_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small five-day forecaster per fund and return its size and losses."""
    models = fit.fit_forecasters(
        _build_five_day_samples(spark, data_dir), [FIVE_DAY_SETTINGS]
    )
    return models.select(
        *RUN_KEY, "fitted_rows", "parameters", "train_loss", "val_loss"
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small five-day forecaster per fund and score all of the fund's windows."""
    windows = _build_five_day_samples(spark, data_dir)
    models = materialize(fit.fit_forecasters(windows, [FIVE_DAY_SETTINGS]))
    return experiments.format_results(score.predict(windows, models))


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated stored predictions, sorted by run and `row_index`."""
    predictions = deduplicate_predictions(
        read_input(spark, data_dir, "stored_predictions")
    )
    return series.sort_series(predictions, "row_index", RUN_KEY)


def cumulative_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative sums of each stored run's actual and predicted returns."""
    return backtest.select_curve_columns(
        backtest.compute_cumulative_curves(common.load_stored_runs(spark, data_dir))
    )


def melt_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each run's cumulative curves to one row per point, for use in charting tools."""
    return reshape.melt_curves(cumulative_curves(spark, data_dir), [*RUN_KEY, "dt"])


def pnl_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's curves and the PnL of trading in the forecast direction."""
    return backtest.select_curve_columns(
        backtest.pnl_follow(common.load_stored_runs(spark, data_dir))
    )


def pnl_fade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's curves and the PnL of trading against its forecast."""
    return backtest.select_curve_columns(
        backtest.pnl_fade(common.load_stored_runs(spark, data_dir))
    )


def pnl_sized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's curves and the PnL of sized positions against its forecast."""
    return backtest.select_curve_columns(
        backtest.pnl_sized(common.load_stored_runs(spark, data_dir))
    )


def _bars(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return get_latest_bars(read_input(spark, data_dir, table)).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )


def _build_five_day_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_series = common.build_study_series(
        common.load_fund_returns(spark, data_dir)
    )
    return experiments.build_experiment_samples(labelled_series, [FIVE_DAY_SETTINGS])
