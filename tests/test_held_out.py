"""Tests that every training job learns a synthetic signal and generalises to held-out dates.

Returns have a realistic volatility of about 2% and follow an AR(1) process with coefficient -0.7.
The optimal forecast has about half the squared error of the zero baseline, which no constant beats.
"""

import datetime

import numpy as np
import pytest

from barcast.plans import training
from barcast.sources.inputs import read_input
from tests.building import (
    HEADER,
    INF,
    NAN,
    make_quote_lines,
    make_loaded_bars,
    quote,
    table,
)

DATES = [datetime.date(2002, 1, 1) + datetime.timedelta(days=6 * n) for n in range(900)]
OUTPUT_LAYERS = [{"units": 1, "activation": "linear"}]


def generate_close_prices(noise_std: float, seed: int) -> list[float]:
    shocks = np.random.default_rng(0).normal(0, 0.015, len(DATES))
    returns = [0.0]
    for shock in shocks:
        returns.append(shock - 0.7 * returns[-1])
    ticker_noise = np.random.default_rng(seed).normal(0, noise_std, len(DATES))
    return list(np.round(1000 * np.cumprod(1 + ticker_noise + returns[1:]), 4))


def make_dirty_bars(closes_by_ticker: dict[str, list[float]]) -> list[tuple]:
    rows = [
        (ticker, dt, close)
        for ticker, closes in closes_by_ticker.items()
        for dt, close in zip(DATES, closes)
    ]
    first_ticker = rows[0][0]
    superseded_rows = [(first_ticker, dt, 1.0) for dt in DATES[::50]]
    invalid_rows = [
        (first_ticker, DATES[n], close)
        for n, close in ((200, NAN), (400, None), (800, INF))
    ]
    unusable_rows = [
        (None, DATES[0], 1.0),
        (first_ticker, None, 1.0),
        ("one bar", DATES[300], 1.0),
    ]
    return [
        (n, *row)
        for n, row in enumerate(superseded_rows + rows + invalid_rows + unusable_rows)
    ]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("market"))
    stock_closes = {
        name: generate_close_prices(0.003, seed)
        for seed, name in enumerate(["A", "B"], start=1)
    }
    lines = make_quote_lines(
        1, "A", 0, HEADER, *map(quote, DATES, stock_closes["A"]), "", "<html>"
    )
    tables = {
        "fund_bars": make_loaded_bars(
            spark, make_dirty_bars({"fund": generate_close_prices(0, 0)})
        ),
        "component_bars": make_loaded_bars(spark, make_dirty_bars(stock_closes)),
        "symbols": table(
            spark, "symbols", [(name, "fund", None) for name in ("A", "A", "B", None)]
        ),
        "quote_lines": table(spark, "quote_lines", lines + lines[::9]),
        "experiments": table(
            spark,
            "experiments",
            [
                (f"{n} day", n, [8], None, OUTPUT_LAYERS, None, 16, 25, 0.1, 1)
                for n in (1, 3)
            ],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return input_dir


def relative_error(predictions) -> float:
    pdf = predictions.dropna().toPandas()
    return ((pdf.prediction - pdf.ret) ** 2).sum() / (pdf.ret**2).sum()


@pytest.mark.parametrize(
    "job, options",
    [
        (training.train_one_step_forecaster, {}),
        (training.train_stacked_forecaster, {}),
        (training.train_lookback_forecaster, {}),
        (training.train_stacked_lookback_forecaster, {"epochs": 20}),
        (training.train_panel_forecaster, {}),
        (training.train_pooled_forecaster, {}),
    ],
)
def test_forecasts_beat_zero_baseline_on_test_split(spark, market, job, options):
    assert relative_error(job(spark, market, **options).where("split = 'test'")) < 0.7


def test_direction_classifier_beats_chance(spark, market):
    predictions = training.train_direction_classifier(spark, market).where(
        "split = 'test'"
    )
    pdf = predictions.dropna().toPandas()
    assert ((pdf.p_up > 0.5) == pdf.label).mean() > 0.65


def test_walk_forward_beats_zero_baseline_without_lookahead(spark, market, tmp_path):
    before_cutoff = "dt < DATE '2012-07-01'"
    truncated_bars = read_input(spark, market, "fund_bars").where(before_cutoff)
    truncated_bars.write.parquet(f"{tmp_path}/fund_bars.parquet")
    settings = training.YEARLY_SETTINGS.but(epochs=60)
    full_run, truncated_run = (
        training.walk_forward_retraining(spark, input_dir, settings=settings)
        for input_dir in (market, str(tmp_path))
    )
    assert relative_error(full_run) < 0.9
    forecasts = [
        set(df.drop("ret").collect())
        for df in (full_run.where(before_cutoff), truncated_run)
    ]
    assert forecasts[0] == forecasts[1] != set()
