"""Test training jobs for correct sample selection, model quality and no test data leakage."""

import inspect

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.cli import discover_jobs
from barcast.forecasting import experiments, fit
from barcast.plans import steps, training
from tests.building import collect_column, day, make_loaded_bars, make_returns
from tests.comparing import run_query, assert_same_rows
from tests.expected_samples import (
    assert_frames_equal,
    expected_windows,
    check_and_compute_relative_error,
)


@pytest.fixture
def series(spark):
    """Generate synthetic returns labelled with -0.5 times the return plus noise."""
    rng = np.random.default_rng(0)
    returns_df = make_returns(
        spark, {f"T{n}": rng.normal(0, 0.02, 200 + 50 * n) for n in range(4)}
    )
    return returns_df.withColumn(
        "label", -0.5 * F.col("ret") + 0.005 * F.sin(F.unix_date("dt"))
    )


def test_wide_fund_is_fitted_with_bounded_packed_row_size(spark):
    member_returns = F.transform(
        F.sequence(F.lit(1), F.lit(4000)), lambda n: F.sin(F.col("id") * n) / 50
    )
    samples_df = spark.range(400).select(
        F.lit("wide").alias("fund"),
        F.date_from_unix_date(F.col("id").cast("int")).alias("dt"),
        F.lit("train").alias("split"),
        F.array(member_returns.cast("array<float>")).alias("x"),
        (F.sin("id") / 50).alias("label"),
    )
    assert (
        fit._pack_samples(samples_df, ["fund"]).agg(F.max(F.size("x"))).first()[0]
        < 300_000
    )
    model = fit.fit_forecasters(
        samples_df, [training.PANEL_SETTINGS.but(epochs=5)], ["fund"]
    ).toArrow()
    assert model["fitted_rows"].to_pylist() == [400]
    assert (
        model["train_loss"][0].as_py()
        < 0.5 * samples_df.agg(F.var_pop("label")).first()[0]
    )


def test_pooled_job_uses_every_training_window(spark, data_dir, duck, warehouse):
    actual = training.train_pooled_forecaster(
        spark, data_dir, warehouse.path
    ).toPandas()
    windows = expected_windows(duck, 5, source="component")
    assert check_and_compute_relative_error(actual, windows, pooled=True) < 1
    (model,) = warehouse.table("pooled_model").read().collect()
    assert model.fitted_rows == windows.fitted.sum()


def test_panel_model_is_stored_with_its_features(spark, data_dir, duck, warehouse):
    expected = run_query(
        duck,
        """
        SELECT ticker AS fund, dt,
               if(row_number() OVER (PARTITION BY ticker ORDER BY dt)
                  <= floor(count(*) OVER (PARTITION BY ticker) * 0.67), 'train', 'test') AS split,
               next_ret AS ret
        FROM funds
        WHERE ticker IN (SELECT fund FROM features) AND dt > '2003-01-01' AND dt < '2017-02-28'
        """,
    )
    result_df = training.train_panel_forecaster(spark, data_dir, warehouse.path)
    assert_same_rows(result_df.drop("prediction").toArrow(), expected)
    train_pdf = result_df.where("split = 'train' AND ret IS NOT NULL").toPandas()
    assert ((train_pdf.prediction - train_pdf.ret) ** 2).sum(skipna=False) < (
        train_pdf.ret**2
    ).sum()
    features_by_fund = (
        run_query(duck, "SELECT * FROM features")
        .to_pandas()
        .groupby("fund")
        .ticker.apply(sorted)
    )
    for model in warehouse.table("panel_models").read().collect():
        assert model.tickers == features_by_fund[model.fund]
        assert len(model.lstm[0].w) == len(model.tickers)


def test_direction_classifier_outputs_calibrated_probabilities(spark, data_dir, duck):
    actual = (
        training.train_direction_classifier(spark, data_dir)
        .orderBy("ticker", "dt")
        .toPandas()
    )
    windows = expected_windows(duck, 5)
    expected = windows.assign(
        label=(windows.ret > 0).where(windows.ret.notna()).astype(float)
    )
    assert_frames_equal(
        actual.drop(columns="p_up").astype({"label": float}),
        expected[actual.columns[:-1]],
    )
    assert actual.p_up.notna().equals(
        windows.whole & windows.groupby("ticker").fitted.transform("any")
    )
    train_pdf = actual[windows.fitted]
    assert train_pdf.p_up.nunique() > len(train_pdf) / 2
    assert (
        -np.log(
            np.where(train_pdf.label == 1, train_pdf.p_up, 1 - train_pdf.p_up)
        ).mean()
        < 0.7
    )


def test_walk_forward_trains_only_on_labels_known_before_forecast_year(spark):
    series_df = make_returns(spark, {"A": [0.01] * 367}).withColumn(
        "label", F.col("ret")
    )
    train_df = experiments.build_walk_forward_samples(
        experiments.build_yearly_windows(series_df, lookback=2)
    )
    assert set(collect_column(train_df, "year")) == {2011}
    assert collect_column(train_df, "dt") == [day(n) for n in range(1, 364)]


def test_walk_forward_covers_years_with_sufficient_history(spark, data_dir, duck):
    expected = run_query(
        duck,
        """
        WITH windows AS (
            SELECT ticker, dt, next_ret, lead(dt) OVER w AS next_dt,
                   lag(ret) OVER w + ret + next_ret AS total
            FROM funds WINDOW w AS (PARTITION BY ticker ORDER BY dt)
            QUALIFY row_number() OVER w >= 2
        ), years AS (
            SELECT y.ticker, y.year, count(total) AS fitted_rows
            FROM (SELECT DISTINCT ticker, year(dt) AS year FROM windows) y
            JOIN windows p ON p.ticker = y.ticker AND year(p.next_dt) < y.year
            GROUP BY ALL HAVING count(total) >= 100
        )
        SELECT w.ticker, dt, fitted_rows, next_ret AS ret
        FROM windows w JOIN years y ON y.ticker = w.ticker AND y.year = year(dt)
        """,
    )
    actual = training.walk_forward_retraining(spark, data_dir).toArrow()
    assert_same_rows(actual.drop_columns("prediction"), expected)
    scored = actual.drop_null().to_pandas()
    assert ((scored.prediction - scored.ret) ** 2).mean() <= 1.1 * (
        scored.ret**2
    ).mean()


def test_linear_baseline_matches_closed_form_ridge_regression(spark, odd_dir, odd_duck):
    models = {
        row.ticker: row
        for row in training.linear_lookback_baseline(spark, odd_dir).collect()
    }
    windows = expected_windows(odd_duck, 5, source="component")
    train_counts = windows.groupby("ticker").fitted.sum()
    assert set(models) == set(train_counts.index[train_counts >= 30])
    for ticker, model in models.items():
        samples = windows[windows.usable & (windows.ticker == ticker)]
        x = np.stack(samples.x)
        y = samples.ret.to_numpy()
        train_mask = samples.fitted.to_numpy()
        centred = x[train_mask] - x[train_mask].mean(axis=0)
        slopes = np.linalg.solve(
            centred.T @ centred + 1e-6 * np.eye(5), centred.T @ y[train_mask]
        )
        intercept = (y - x @ slopes)[train_mask].mean()
        squared_errors = (intercept + x @ slopes - y) ** 2
        test_mse = None if train_mask.all() else squared_errors[~train_mask].mean()
        expected = [
            train_mask.sum(),
            (~train_mask).sum(),
            intercept,
            *slopes,
            squared_errors[train_mask].mean(),
            test_mse,
        ]
        assert [*model[1:4], *model.slopes, *model[5:]] == pytest.approx(
            expected, rel=1e-8, abs=1e-12
        )


def test_five_day_model_train_loss_matches_prediction_mse(spark, data_dir, duck):
    scored = steps.predict(spark, data_dir).drop("experiment").toPandas()
    assert (
        check_and_compute_relative_error(scored, expected_windows(duck, 5, 0.1)) < 1.05
    )
    squared_errors = ((scored.prediction - scored.ret) ** 2)[
        scored.split == "train"
    ].groupby(scored.ticker)
    train_losses = {
        row.ticker: row.train_loss
        for row in steps.fit_forecasters(spark, data_dir).collect()
    }
    assert train_losses == pytest.approx(squared_errors.mean().dropna().to_dict())
