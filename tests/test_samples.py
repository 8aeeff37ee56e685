"""Test lookback windows, labels, dataset splits and panel reshaping."""

import pytest
from pyspark.sql import functions as F

from barcast.operators import samples
from barcast.plans import samples as sample_jobs
from barcast.plans import steps
from tests.building import NAN, collect_column, day, make_returns


def windows_of(spark, returns_by_ticker, lookback):
    return samples.build_lookback_windows(
        samples.to_sequences(make_returns(spark, returns_by_ticker), ["ret"]), lookback
    )


def test_windows_preserve_nulls_and_do_not_cross_series(spark):
    windows_df = windows_of(spark, {"A": [1, NAN, 3, 4], "SHORT": [5, 6]}, 3)
    assert collect_column(windows_df, "x") == [[[1], [None], [3]], [[None], [3], [4]]]
    assert collect_column(windows_df, "start_dt") == [day(0), day(1)]


def test_labels_align_with_window_end_date(spark):
    labels_df = make_returns(spark, {"A": [2, 3, NAN]})
    labelled_df = samples.align_labels(
        windows_of(spark, {"A": [1, 2, 3]}, 2), labels_df
    )
    assert collect_column(labelled_df, "label") == [3, None]
    assert samples.filter_complete_samples(labelled_df).count() == 1


def test_split_sizes_use_row_count_before_windowing(spark):
    windows_df = windows_of(spark, {"A": [0.0] * 4573}, [1, 2, 5])
    split_df = samples.split_validation_tail(samples.chronological_split(windows_df))
    counts_df = (
        split_df.groupBy("lookback")
        .pivot("split", ["train", "validation", "test"])
        .count()
    )
    expected = [(1, 2756, 307, 1510), (2, 2756, 307, 1509), (5, 2756, 307, 1506)]
    assert sorted(map(tuple, counts_df.collect())) == expected


def test_rejects_zero_lookback(spark):
    with pytest.raises(ValueError, match="at least one step"):
        windows_of(spark, {"A": [1]}, 0)


def test_wide_panel_matches_array_panel(spark, odd_dir):
    array_rows = (
        sample_jobs.return_panel(spark, odd_dir)
        .filter(F.col("fund") == "oddfund")
        .collect()
    )
    wide_rows = sample_jobs.wide_fund_panel(spark, odd_dir, "oddfund").collect()
    assert len(wide_rows) > 0
    assert {row[0]: list(row[1:]) for row in wide_rows} == {
        row.dt: row.rets for row in array_rows
    }
