"""Test return calculations, incremental refresh and return statistics."""

import numpy as np
import pandas as pd
import pytest

from barcast.operators import bars, return_statistics, returns, series
from tests import building
from tests.building import (
    NAN,
    collect_column,
    day,
    make_loaded_bars,
    make_timestamp,
    table,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def closes(spark):
    prices = {
        "A": (1, [100, 110, 99, 0, 50, None, 60]),
        "B": (2, [20, 25]),
        "C": (3, [7]),
    }
    rows = [
        (ticker, day(n), close)
        for ticker, (start_day, values) in prices.items()
        for n, close in enumerate(values, start_day)
    ]
    return table(spark, "ticker string, dt date, close double", rows[::-1])


def test_returns_require_positive_previous_close(closes):
    actual = collect_column(returns.simple_returns(closes), "ret", "ticker", "dt")
    assert actual == pytest.approx(
        [None, 0.1, -0.1, -1, None, None, None, None, 0.25, None]
    )


def test_next_returns_require_positive_next_close_and_nonzero_close(closes):
    actual = collect_column(returns.compute_next_returns(closes), "ret", "ticker", "dt")
    assert actual == pytest.approx(
        [0.1, -0.1, None, None, None, None, None, 0.25, None, None]
    )


def test_history_filter_includes_series_starting_on_cutoff(closes):
    filtered_df = returns.filter_by_history(
        returns.simple_returns(closes), closes, day(2)
    )
    assert collect_column(filtered_df, "ticker", "ticker") == ["A"] * 5 + ["B"]


def test_date_bounds_are_exclusive(closes):
    assert set(
        collect_column(series.filter_date_range(closes, day(2), day(5)), "dt")
    ) == {day(3), day(4)}


def test_series_are_sorted_with_nulls_last(closes):
    sorted_rows = series.sort_series(closes, by="close").collect()
    assert [row.close for row in sorted_rows] == [
        0,
        50,
        60,
        99,
        100,
        110,
        None,
        20,
        25,
        7,
    ]


def test_one_new_bar_upserts_two_rows(spark):
    existing_df = returns.compute_linked_returns(
        make_loaded_bars(spark, [(n, "A", day(n), 10.0 + n) for n in range(50)])
    )
    upserts_df = returns.compute_return_upserts(
        existing_df, make_loaded_bars(spark, [(99, "A", day(50), 9.0)])
    )
    assert collect_column(upserts_df, "change") == ["changed", "new"]


def test_revision_history_is_unchanged_by_splitting_hot_key(spark):
    rng = np.random.default_rng(0)
    reloads = [
        (n, "HOT", day(0), [1.0, 2.0, None][rng.integers(3)]) for n in range(300)
    ]
    bars_df = make_loaded_bars(
        spark, reloads + [(300, "COLD", day(0), 1.0), (301, "COLD", day(0), 2.0)]
    )
    split_history_df = bars.build_revision_history(bars_df, max_group_rows=20)
    assert_same_rows(
        split_history_df.toArrow(), bars.build_revision_history(bars_df).toArrow()
    )


def test_non_finite_prices_produce_null_returns(spark):
    bars_df = make_loaded_bars(
        spark, [(n, "A", day(n), close) for n, close in enumerate([1.0, NAN, 2.0, 3.0])]
    )
    assert collect_column(returns.simple_returns(bars_df), "ret") == [
        None,
        None,
        None,
        0.5,
    ]
    assert collect_column(returns.compute_next_returns(bars_df), "ret") == [
        None,
        None,
        0.5,
        None,
    ]


def test_as_of_bars_ignore_later_corrections(spark):
    rows = [(1, "A", day(0), 1.0), (2, "A", day(1), 2.0), (3, "A", day(0), 3.0)]
    history_df = bars.build_revision_history(make_loaded_bars(spark, rows))
    snapshots = [
        collect_column(bars.get_bars_as_of(history_df, make_timestamp(n)), "close")
        for n in range(4)
    ]
    assert snapshots == [[], [1], [1, 2], [3, 2]]


@pytest.mark.parametrize("decay", [0.94, 0.5])
def test_ewma_volatility_matches_pandas_on_long_series(spark, decay):
    values = np.random.default_rng(0).normal(0, 0.02, 13_000)
    values[::7] = NAN
    result_df = return_statistics.with_ewma_volatility(
        building.make_returns(spark, {"A": values}), decay
    )
    expected = (
        pd.Series(values**2).ewm(alpha=1 - decay, adjust=False, ignore_na=True).mean()
        ** 0.5
    )
    np.testing.assert_allclose(
        np.array(collect_column(result_df, "ewma_volatility"), float), expected, 1e-10
    )
