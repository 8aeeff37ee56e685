"""Tests for fund tracking against constituent baskets. All listings and returns are synthetic."""

import datetime

import pytest

from barcast.operators import funds, skew
from tests.building import NAN, day, make_returns, table
from tests.shuffles import shuffled

RETURN_SCHEMA = "ticker string, dt date, ret double"


def test_each_bar_uses_constituents_as_of_its_date(spark):
    snapshots = {day(1): "AAB", day(3): "BCX", day(4): "A", day(31): "AC", day(95): "B"}
    listings = [
        (ticker, "F", date) for date, tickers in snapshots.items() for ticker in tickers
    ]
    ignored = [
        (None, "F", day(2)),
        ("A", None, day(2)),
        ("C", "F", None),
        ("A", "f", day(0)),
    ]
    stock_returns = make_returns(
        spark, {"A": [1] * 100, "B": [2, 2, NAN] + [2] * 97, "C": [4] * 100}
    )
    max_date = datetime.date.max
    dates = [*map(day, (0, 1, 2, 3, 30, 31, 92)), max_date]
    bars = [
        *(("F", date, 3.0) for date in dates),
        ("F", day(5), None),
        ("G", day(1), 3.0),
    ]
    actual = funds.compute_basket_tracking(
        table(spark, "symbols", listings + ignored),
        stock_returns,
        table(spark, RETURN_SCHEMA, bars),
    )
    assert [tuple(row) for row in actual.orderBy("fund", "dt").collect()] == [
        ("F", day(0), 0, 0, 3, None, None),
        ("F", day(1), 2, 2, 3, 1.5, 1.5),
        ("F", day(2), 2, 1, 3, 1, 2),
        ("F", day(3), 3, 2, 3, 3, 0),
        ("F", day(5), 1, 1, None, 1, None),
        ("F", day(30), 1, 1, 3, 1, 2),
        ("F", day(31), 2, 2, 3, 2.5, 0.5),
        ("F", day(92), 2, 2, 3, 2.5, 0.5),
        ("F", max_date, 1, 0, 3, None, None),
        ("G", day(1), 0, 0, 3, None, None),
    ]


@pytest.mark.parametrize("lists", [[], [("A", "F", day(1))]])
def test_keeps_bars_without_an_effective_listing(spark, lists):
    returns = make_returns(spark, {"A": [1, 1]}), make_returns(spark, {"F": [2]})
    actual = funds.compute_basket_tracking(
        table(spark, "symbols", lists), *returns
    ).collect()
    assert list(map(tuple, actual)) == [("F", day(0), 0, 0, 2, None, None)]


def test_fund_bars_are_shuffled_only_for_listing_and_basket_joins(spark, monkeypatch):
    # Disable materialization so that every shuffle appears in a single plan.
    monkeypatch.setattr(funds, "materialize", lambda df: df, raising=False)
    days = 1000
    symbols = table(spark, "symbols", [("A", "F", day(0))])
    returns = make_returns(spark, {"A": [1]}), make_returns(spark, {"F": [2] * days})
    assert sum(shuffled(funds.compute_basket_tracking(symbols, *returns))) < 2.5 * days


def test_constituents_are_pre_aggregated_before_basket_shuffle(spark):
    days, tickers = 730, [f"T{n}" for n in range(30)]
    symbols = table(spark, "symbols", [(ticker, "F", day(0)) for ticker in tickers])
    stock_returns = make_returns(
        spark, dict.fromkeys([*tickers, "UNLISTED"], [1] * days)
    )
    partitioned = stock_returns.repartition("ticker").sortWithinPartitions(
        "ticker", "dt"
    )
    baskets = funds.compute_basket_tracking(
        symbols, partitioned, make_returns(spark, {"F": [2] * days})
    )
    ticker_shuffle, month_shuffle, *other_shuffles = shuffled(baskets)
    assert (ticker_shuffle, month_shuffle) == (
        stock_returns.count(),
        len(tickers) * days,
    )
    assert max(other_shuffles) < 2 * days


@pytest.mark.parametrize("stocks, holders, days", [(900, 1, 31), (1, 30, 900)])
def test_skewed_month_or_ticker_is_split_across_tasks(
    spark, monkeypatch, stocks, holders, days
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2500)
    listing_rows = [
        (f"T{n}", f"F{k}", day(0)) for n in range(stocks) for k in range(holders)
    ]
    listings = table(spark, "symbols", listing_rows)
    fund_returns = make_returns(spark, {f"F{k}": [2] * days for k in range(holders)})
    periods = funds._build_listing_periods(listings, fund_returns)
    stock_returns = make_returns(spark, {f"T{n}": [1] * days for n in range(stocks)})
    members = periods.join(listings, ["fund", "listed_on"])
    joined = funds._join_by_month(
        members, stock_returns.select("*", funds._month_index()), periods
    )
    task_sizes = [row["count"] for row in joined.groupBy("task").count().collect()]
    assert sum(task_sizes) == stocks * holders * days
    assert max(task_sizes) < 1.3 * 2500
