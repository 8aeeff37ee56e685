"""Tests for point-in-time returns computed from versioned bars. All bars are synthetic."""

import datetime
import math
import random

from barcast.operators.returns import compute_point_in_time_returns
from tests.building import INF, NAN, day, table
from tests.shuffles import shuffled

BAR_VERSION_SCHEMA = (
    "ticker string, dt date, bar_id bigint, close double, loaded_at timestamp"
)


def end_of_day(day_offset: int) -> datetime.datetime:
    return datetime.datetime.combine(
        day(day_offset), datetime.time(23, 59), datetime.UTC
    )


def reference_return(versions: list[tuple], date: datetime.date) -> float | None:
    """Compute the return on `date` from `dt, bar_id, close` rows. Ties use the higher close."""

    def get_latest_close(candidates: list[tuple]) -> float | None:
        ordered = sorted(
            candidates, key=lambda row: [(value is not None, value) for value in row]
        )
        return ordered[-1][2] if ordered else None

    close = get_latest_close([row for row in versions if row[0] == date])
    prev_close = get_latest_close([row for row in versions if row[0] < date])
    return (
        None
        if None in (close, prev_close) or prev_close <= 0
        else (close - prev_close) / prev_close
    )


def test_returns_use_versions_loaded_as_of_each_day(spark):
    rng, rows = random.Random(0), []
    for _ in range(3000):
        day_offset = rng.randrange(30)
        ticker = rng.choice([None, *(f"T{n}" for n in range(60))])
        bar_id = rng.choice([None, *range(8)])
        close = rng.choice([None, NAN, INF, *map(float, range(-1, 30))])
        loaded_at = rng.choice(
            [None, *(end_of_day(day_offset + n) for n in (-2, 0, 0, 0, 1, 2, 3, 40))]
        )
        rows.append(
            (ticker, day(day_offset) if day_offset else None, bar_id, close, loaded_at)
        )

    expected = {}
    for ticker, date in {row[:2] for row in rows if None not in row[:2]}:
        all_versions, known_versions = [], []
        for _, dt, bar_id, close, loaded_at in (
            row for row in rows if row[0] == ticker and row[1]
        ):
            all_versions.append(
                (dt, bar_id, close if math.isfinite(close or 0) else None)
            )
            if loaded_at.date() <= date if loaded_at else dt < date:
                known_versions.append(all_versions[-1])
        expected[ticker, date] = reference_return(all_versions, date), reference_return(
            known_versions, date
        )

    actual = compute_point_in_time_returns(
        table(spark, BAR_VERSION_SCHEMA, rows + rows[:500])
    ).collect()
    assert len(actual) == len(expected)
    assert {
        (row.ticker, row.dt): (row.ret, row.known_ret) for row in actual
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_point_in_time_returns(table(spark, BAR_VERSION_SCHEMA, [])).collect()
        == []
    )


def test_on_time_bar_adds_one_small_row_per_shuffle(spark):
    rows = [("A", day(n), n, 1.0, end_of_day(n)) for n in range(0, 600, 3)]
    bar_versions = table(spark, BAR_VERSION_SCHEMA, rows)
    assert shuffled(compute_point_in_time_returns(bar_versions)) == [len(rows)] * 2
    assert max(
        shuffled(compute_point_in_time_returns(bar_versions), "dataSize")
    ) < 100 * len(rows)


def test_frequently_reloaded_bar_is_pre_aggregated_before_shuffle(spark):
    rows = [("A", day(0), n, 1.0, end_of_day(n % 3)) for n in range(5000)]
    assert (
        max(
            shuffled(
                compute_point_in_time_returns(table(spark, BAR_VERSION_SCHEMA, rows))
            )
        )
        < 50
    )
