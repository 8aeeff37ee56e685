"""Tests for the command-line interface."""

import pytest

from barcast import cli
from tests.building import collect_column, day, make_loaded_bars


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_accepts_table_and_date_options(spark, tmp_path):
    input_path = str(tmp_path / "bars")
    output_path = str(tmp_path / "curves")
    make_loaded_bars(
        spark, [(n, "A", day(n), 10.0 + n) for n in range(9)]
    ).write.parquet(input_path)
    date_args = ["--after", str(day(2)), "--before", str(day(5))]
    cli.main(
        [
            "backtest_naive_forecast",
            "--loads",
            input_path,
            *date_args,
            "--save",
            output_path,
        ]
    )
    assert collect_column(spark.read.parquet(output_path), "dt") == [day(3), day(4)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
