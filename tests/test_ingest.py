"""Tests for ingesting quote files and staged CSV bars. All quotes are synthetic."""

import pytest
from pyspark.errors import PySparkException
from barcast.sources import bar_csv, quote_files
from barcast.sources.tables import Table
from tests.building import (
    HEADER,
    collect_column,
    day,
    make_quote_lines,
    make_loaded_bars,
    quote,
    table,
)


@pytest.fixture
def landed(tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "AA-B.csv").write_text(
        "\n".join([HEADER, quote(day(2), 110), HEADER, quote(day(1), 100)])
    )
    (landing_dir / "^X Y+%41.U.csv").write_text(f"{HEADER}\n{quote(day(1), 7)}\n")
    return landing_dir


def test_parses_ticker_from_file_name(spark, landed):
    bars = (
        quote_files.ingest_quotes(spark, str(landed))
        .select("ticker", "dt", "close")
        .collect()
    )
    expected = [("AA-B", day(1), 100), ("AA-B", day(2), 110), ("^X Y+%41.U", day(1), 7)]
    assert sorted(map(tuple, bars)) == expected


def test_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "A.csv").write_bytes(f"{HEADER}\r\n{quote(day(1), 7)}\r\n".encode())
    assert collect_column(
        quote_files.ingest_quotes(spark, str(tmp_path)), "adj_close"
    ) == [7]


@pytest.mark.parametrize(
    "line",
    [
        "",
        "2010-01-01,1,2,3,4,5",
        "2010-01-01,1,2,3,4,5,6,7",
        "2010-01-01,1,2,3,null,5,6",
    ],
)
def test_malformed_line_raises_even_on_count(spark, landed, line):
    (landed / "BAD.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(PySparkException, match="line of BAD"):
        quote_files.ingest_quotes(spark, str(landed)).count()


def test_skewed_ticker_is_written_to_multiple_files(spark, tmp_path):
    lines = table(
        spark, "quote_lines", make_quote_lines(1, "HOT", 0, *map(str, range(60)))
    )
    quote_files.write_quote_files(lines, str(tmp_path / "files"), lines_per_file=10)
    restored = quote_files.read_quote_files(spark, str(tmp_path / "files")).collect()
    assert sorted(int(row.line) for row in restored if row.line != HEADER) == list(
        range(60)
    )
    assert len({row.file for row in restored}) > 1


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    tickers = ["two\nlines", "a\rb", "a\r\nb", "\tTAB ", '"', "\\N", "null"]
    closes = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 1e22, 0.0, None]
    bars = make_loaded_bars(
        spark, [(n, tickers[n], day(n), closes[n]) for n in range(7)]
    )
    bar_csv.write_bars_csv(bars, str(tmp_path))
    loaded = bar_csv.read_bars_csv(spark, str(tmp_path))
    assert (collect_column(loaded, "ticker"), collect_column(loaded, "close")) == (
        tickers,
        closes,
    )
