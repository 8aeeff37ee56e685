"""Tests for jobs that train a grid of experiments."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from barcast.forecasting.settings import Settings, read_settings
from barcast.sources.inputs import read_input
from tests.building import table
from tests.expected_samples import expected_windows, check_and_compute_relative_error


@pytest.fixture(scope="module")
def grid(spark, data_dir):
    return read_settings(read_input(spark, data_dir, "experiments"))[0]


def assert_complete(predictions, grid, duckdb_conn):
    assert set(predictions.experiment) == {settings.experiment for settings in grid}
    for settings in grid:
        rows = predictions[predictions.experiment == settings.experiment].drop(
            columns="experiment"
        )
        windows = expected_windows(
            duckdb_conn, settings.lookback, settings.validation_split
        )
        assert np.isfinite(check_and_compute_relative_error(rows, windows))
        if settings.dense[-1][1] == "softmax":
            assert set(rows.prediction.dropna()) == {1}


def test_duplicate_rows_and_wide_layers_do_not_drop_experiments(spark, data_dir, grid):
    experiments = read_input(spark, data_dir, "experiments")
    assert (
        read_settings(
            experiments.withColumn("copy", F.explode(F.lit(list(range(700)))))
        )[0]
        == grid
    )
    assert Settings("wide", lstm_units=(5000,)).lstm_units == (5000,)
