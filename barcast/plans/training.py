"""Jobs that train one experiment's forecasters and write the models and their predictions.

Each job trains for its preset's full number of epochs unless `epochs` is overridden.
"""

import datetime
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.forecasting import experiments, saved
from barcast.forecasting.fit import fit_forecasters, loss_history
from barcast.forecasting.linear import fit_linear_baseline
from barcast.forecasting.pooled import fit_pooled
from barcast.forecasting.presets import PRESETS
from barcast.forecasting.score import predict, predict_series, predict_shared
from barcast.forecasting.settings import Settings
from barcast.operators import panels
from barcast.operators.samples import (
    align_labels,
    chronological_split,
    split_validation_tail,
)
from barcast.operators.scores import attach_predictions
from barcast.operators.series import filter_date_range
from barcast.plans import common
from barcast.plans.returns import fund_return_tables
from barcast.schemas import BAR_KEY, TICKER_KEY
from barcast.scratch import materialize
from barcast.session import run_concurrently
from barcast.sources.database import Database, quote_table_name
from barcast.sources.inputs import read_input
from barcast.sources.results import (
    require_unpublished,
    write_predictions,
    write_predictions_to_database,
)
from barcast.sources.tables import Warehouse

PANEL_SETTINGS = PRESETS["one_step"].but(experiment="panel")
DIRECTION_SETTINGS = Settings(
    "direction",
    lookback=5,
    lstm_units=(5,),
    dropout=0.2,
    dense=((1, "sigmoid"),),
    epochs=30,
    random_state=7,
    loss="log",
)
POOLED_SETTINGS = Settings(
    "pooled", lookback=5, lstm_units=(5,), batch_size=64, epochs=3, random_state=7
)
YEARLY_SETTINGS = PRESETS["two_day"].but(
    experiment="yearly", epochs=5, validation_split=0.0
)
MIN_YEARLY_ROWS = 100
FINE_TUNING_SINCE = datetime.date(2016, 1, 1)


def train_experiment(
    warehouse: Warehouse,
    settings: Settings,
    after: datetime.date = common.STUDY_AFTER,
    before: datetime.date = common.STUDY_BEFORE,
    align: str = "end",
    database: Database | None = None,
) -> DataFrame:
    """Fit a forecaster per fund on the stored return tables and return all predictions.

    Writes `<experiment>_models`, `<experiment>_history` (per-epoch losses) and
    `<experiment>_predictions`. Rows outside the test split are then published under `results`,
    or to `database` if one is given. If the experiment is already published there, the job fails
    before writing anything. With `align="start"`, published rows use their window's start date,
    matching legacy result tables.
    """
    results_path = warehouse.path_of("results")
    if database:
        database.require_absent(warehouse.spark, quote_table_name(settings.experiment))
    else:
        require_unpublished(warehouse.spark, results_path, settings.experiment)
    inputs, labels = (
        filter_date_range(warehouse.table(name).read(), after, before)
        for name in ("fund_returns", "fund_next_day_returns")
    )
    series = align_labels(inputs, labels)
    samples = experiments.build_experiment_samples(series, [settings])
    models = _write_experiment_table(
        warehouse, settings, "models", fit_forecasters(samples, [settings])
    )
    scored = experiments.format_results(predict_series(series, models, [settings]))
    predictions, _ = run_concurrently(
        warehouse.spark,
        lambda: _write_experiment_table(warehouse, settings, "predictions", scored),
        lambda: _write_experiment_table(
            warehouse, settings, "history", loss_history(models)
        ),
    )
    in_sample = predictions.filter(F.col("split") != "test")
    if align != "end":
        in_sample = attach_predictions(
            labels, in_sample.withColumnRenamed("dt", "end_dt"), align
        )
    if database:
        write_predictions_to_database(in_sample, database)
    else:
        write_predictions(in_sample, results_path)
    return predictions.drop("experiment")


def train_one_step_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int | None = None,
) -> DataFrame:
    """Train a 32-unit LSTM per fund to forecast the next return from the current return."""
    return _train_preset(spark, data_dir, out_dir, "one_step", epochs).drop("start_dt")


def train_stacked_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int | None = None,
) -> DataFrame:
    """Train a three-layer LSTM per fund to forecast the next return from the current return."""
    return _train_preset(spark, data_dir, out_dir, "stacked", epochs).drop("start_dt")


def train_lookback_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int | None = None,
) -> DataFrame:
    """Train a two-unit LSTM per fund to forecast the next return from two-day windows."""
    return _train_preset(spark, data_dir, out_dir, "two_day", epochs)


def train_stacked_lookback_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int | None = None,
) -> DataFrame:
    """Train a two-layer LSTM per fund to forecast the next return from five-day windows."""
    return _train_preset(spark, data_dir, out_dir, "five_day_stacked", epochs).drop(
        "start_dt"
    )


def training_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 20
) -> DataFrame:
    """Return each fund model's per-epoch losses and save the weights from its best epoch."""
    settings = PRESETS["five_day"].but(experiment="best_epoch", epochs=epochs)
    series = common.build_study_series(common.load_fund_returns(spark, data_dir))
    samples = experiments.build_experiment_samples(series, [settings])
    fitted_models = fit_forecasters(samples, [settings], TICKER_KEY, keep_best=True)
    models = _write_experiment_table(
        Warehouse(spark, out_dir), settings, "models", fitted_models
    )
    return loss_history(models, TICKER_KEY).drop("accuracy", "val_accuracy")


def train_panel_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = PANEL_SETTINGS,
) -> DataFrame:
    """Train a model per fund to forecast its next return from its long-history members' returns.

    Missing member returns are filled with 0. Each model is saved with its ordered `tickers`.
    """
    warehouse = Warehouse(spark, out_dir)
    keys = ["fund"]
    date_range = common.HISTORY_CUTOFF, common.STUDY_BEFORE
    features = common.load_panel_features(spark, data_dir, common.HISTORY_CUTOFF)
    windows = panels.build_panel_windows(
        features,
        filter_date_range(common.load_stock_returns(spark, data_dir), *date_range),
        filter_date_range(common.load_fund_returns(spark, data_dir), *date_range),
        settings.lookback,
    )
    split_df = split_validation_tail(
        chronological_split(windows), settings.validation_split
    )
    samples = materialize(
        panels.fill_missing_with_zero(split_df).select(
            *keys, "dt", "split", "x", "label"
        )
    )
    fitted_models = fit_forecasters(samples, [settings], keys).join(
        features, keys, "left"
    )
    scored = predict(
        samples,
        _write_experiment_table(warehouse, settings, "models", fitted_models),
        keys,
    )
    return _write_experiment_table(
        warehouse, settings, "predictions", _select_result_columns(scored, keys)
    )


def train_direction_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DIRECTION_SETTINGS,
) -> DataFrame:
    """Train an LSTM per fund to predict `p_up`, the probability of a positive next-day return."""
    warehouse = Warehouse(spark, out_dir)
    series = common.build_study_series(common.load_fund_returns(spark, data_dir))
    direction_series = series.withColumn("label", (F.col("label") > 0).cast("int"))
    samples = experiments.build_experiment_samples(direction_series, [settings])
    models = _write_experiment_table(
        warehouse, settings, "models", fit_forecasters(samples, [settings])
    )
    p_up = F.col("prediction").alias("p_up")
    scored = predict(samples, models, TICKER_KEY).select(
        *BAR_KEY, "split", "label", p_up
    )
    return _write_experiment_table(warehouse, settings, "predictions", scored)


def train_pooled_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = POOLED_SETTINGS,
) -> DataFrame:
    """Train one shared LSTM on the windows of all stocks and use it to forecast each stock."""
    series = common.build_study_series(common.load_stock_returns(spark, data_dir))
    samples = materialize(experiments.build_experiment_samples(series, [settings]))
    model = _write_experiment_table(
        Warehouse(spark, out_dir), settings, "model", fit_pooled(samples, settings)
    )
    return _select_result_columns(predict_shared(samples, model), TICKER_KEY)


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = YEARLY_SETTINGS,
) -> DataFrame:
    """Retrain each fund's model yearly on prior data only, so all forecasts are out of sample."""
    keys = ["ticker", "year"]
    series = common.build_study_series(
        common.load_fund_returns(spark, data_dir), after=None, before=None
    )
    windows = experiments.build_yearly_windows(series, settings.lookback)
    training_samples = experiments.build_walk_forward_samples(windows)
    fitted_models = fit_forecasters(
        training_samples, [settings], keys, min_rows=MIN_YEARLY_ROWS
    )
    models = _write_experiment_table(
        Warehouse(spark, out_dir), settings, "models", fitted_models
    )
    windows_with_model = windows.join(models.select(*keys, "fitted_rows"), keys)
    scored = experiments.format_results(predict(windows_with_model, models, keys))
    return scored.select(*BAR_KEY, "fitted_rows", "ret", "prediction")


def fine_tune_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime.date = FINE_TUNING_SINCE,
) -> DataFrame:
    """Fine-tune each saved model on recent returns and write the better weights to `tuned_models`."""
    models = read_input(spark, data_dir, "saved_models")
    tuned_models = materialize(
        saved.fine_tune(models, common.load_stock_returns(spark, data_dir), since)
    )
    Warehouse(spark, out_dir).replace_table(
        tuned_models.select(models.columns), "tuned_models"
    )
    return tuned_models.select("model_id", "samples", "mse_before", "mse_after")


def linear_lookback_baseline(
    spark: SparkSession, data_dir: str, lookback: int = 5
) -> DataFrame:
    """Fit a linear model on each stock's lagged returns, as a baseline for the LSTMs."""
    return fit_linear_baseline(
        common.build_study_series(common.load_stock_returns(spark, data_dir)), lookback
    )


def _train_preset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    preset: str,
    epochs: int | None,
) -> DataFrame:
    warehouse = Warehouse(spark, out_dir)
    require_unpublished(spark, warehouse.path_of("results"), preset)
    warehouse.replace_tables(
        fund_return_tables(read_input(spark, data_dir, "fund_bars"))
    )
    return train_experiment(warehouse, PRESETS[preset].with_epochs(epochs))


def _write_experiment_table(
    warehouse: Warehouse, settings: Settings, kind: str, rows: DataFrame
) -> DataFrame:
    return warehouse.replace_table(
        rows, f"{quote(settings.experiment, safe='')}_{kind}"
    )


def _select_result_columns(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return experiments.format_results(scored).select(
        *keys, "dt", "split", "ret", "prediction"
    )
