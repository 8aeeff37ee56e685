"""Edge-case rows for the input tables. All names, prices and malformed lines are synthetic."""

import datetime
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barcast.schemas import BAR_VALUE_COLUMNS, INPUT_SCHEMAS
from tests.building import HEADER, INF, NAN, day, make_timestamp, quote

# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
TICKERS = [
    "ODD",
    "odd",
    " ODD ",
    "",
    "A,B",
    'Q"\\',
    "_a/b=%41+",
    "#null",
    "～",
    "\U0001d400",
]
EXPERIMENTS = ["01", "1", "Base", "", "a/b é"]
FUNDS = ["oddfund", "ODDFUND", "flatfund"]
DATES = [
    datetime.date(2002, 12, 20) + datetime.timedelta(days=n) for n in range(25)
] + [day(n) for n in range(-50, 70)]
MALFORMED_LINES = [
    "",
    " ",
    ",,,,,,",
    "Date,a,b,c,d,e,f",
    "Date,too,short",
    "2010-02-30,1,1,1,1,1,1",
    "0000-01-01,1,1,1,1,1,1",
    "2010-1-05,1,1,1,1,1,1",
    "2010-01-05 ,1,1,1,1,1,1",
    "2010-01-05,1e3,1,1,1,1,1",
    "2010-01-05,1.,.5,+1,1,1,1",
    "2010-01-05,1,1,1,1,1,1\r",
    "2010-01-05,١,1,1,1,1,1",
    "2010-01-06,,,,,,",
    "2010-01-07,-0,007,1,-2.50,0,1",
]


def copy_with_edge_case_rows(source_dir: str, target_dir: str) -> None:
    rng = np.random.default_rng(1)
    extra_rows = {
        "symbols": _make_symbol_rows(),
        "quote_lines": _make_quote_rows(),
        "component_bars": _make_bar_rows(rng, TICKERS + ["FLAT", "DOUBLING"]),
        "fund_bars": _make_bar_rows(rng, FUNDS),
        "window_scores": _make_score_rows(rng),
        "stored_predictions": _make_prediction_rows(rng),
    }
    for name in INPUT_SCHEMAS:
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        extra = pa.Table.from_pylist(extra_rows.get(name, []), original.schema)
        pq.write_table(
            pa.concat_tables([original, extra]), f"{target_dir}/{name}.parquet"
        )


def _make_symbol_rows() -> list[dict]:
    members = [*TICKERS, "FLAT", "DOUBLING", "NO BARS", None]
    snapshots = [
        (DATES[14], members),
        (DATES[14], members[:2]),
        (day(3), members[4:]),
        (None, members[:1]),
    ]
    return [
        {"ticker": ticker, "fund": fund, "listed_on": listed_on}
        for fund in [*FUNDS, None]
        for listed_on, tickers in snapshots
        for ticker in tickers
    ]


def _make_quote_rows() -> list[dict]:
    rows, fetch_ids = [], itertools.count(10**6)
    for ticker in TICKERS:
        for minutes, close in ((59, 3), (59, 4), (-1, 5)):
            lines = [
                HEADER,
                *(quote(day(n), close + n) for n in (3, 2, 2, 1)),
                *MALFORMED_LINES,
            ]
            metadata = {
                "fetch_id": next(fetch_ids),
                "ticker": ticker,
                "fetched_at": make_timestamp(minutes),
            }
            rows += [
                {**metadata, "line_no": n, "line": line}
                for n, line in enumerate(lines, 1)
            ]
    return rows + rows[::3]


def _make_bar_rows(rng: np.random.Generator, tickers: list[str]) -> list[dict]:
    rows, market_returns = [], rng.normal(0, 0.01, len(DATES))
    for index, ticker in enumerate(tickers):
        closes = list(
            20
            * np.cumprod(
                1 + market_returns + rng.normal(0, 0.002 * (index + 1), len(DATES))
            )
        )
        if ticker in ("FLAT", "flatfund", "DOUBLING"):
            closes = [
                2.0 ** (n if ticker == "DOUBLING" else 1) for n in range(len(DATES))
            ]
        elif index % 3 == 0:
            closes[30:80:10] = [None, NAN, INF, 0.0, -3.0]
        bars = [(ticker, dt, close) for dt, close in zip(DATES, closes)]
        if ticker in TICKERS:
            del bars[90 + index : 93 + index]
            reloaded = bars[85]
            bars += [
                reloaded,
                (*reloaded[:2], 21.0),
                (*reloaded[:2], NAN),
                (*reloaded[:2], None),
            ]
        rows += bars + [(ticker, None, 1.0), (None, DATES[index], 1.0)]
    rows.append(("UNDATED", None, 1.0))
    return [
        {
            **dict.fromkeys(BAR_VALUE_COLUMNS, close),
            "bar_id": 10**7 + n,
            "ticker": ticker,
            "dt": dt,
            "loaded_at": make_timestamp(int(rng.integers(-200_000, 0))),
        }
        for n, (ticker, dt, close) in enumerate(rows)
    ]


def _random_return(rng: np.random.Generator) -> float | None:
    if rng.random() < 0.15:
        return [None, NAN, INF, -INF, 0.0, -0.0, 0.5, 0.01][rng.integers(8)]
    return rng.normal(0, 0.01)


def _make_score_rows(rng: np.random.Generator) -> list[dict]:
    windows = list(itertools.product(EXPERIMENTS, TICKERS + ["NO BARS"], range(20, 40)))
    return [
        {
            "score_id": 10**7 + n,
            "experiment": experiment,
            "ticker": ticker,
            "start_dt": day(end - len(experiment)),
            "end_dt": day(end),
            "prediction": _random_return(rng),
            "scored_at": make_timestamp(int(rng.integers(-100_000, 0))),
        }
        for n, (experiment, ticker, end) in enumerate(windows + windows[::4])
    ]


def _make_prediction_rows(rng: np.random.Generator) -> list[dict]:
    rows = [
        {
            "experiment": experiment,
            "ticker": ticker,
            "row_index": n // 2,
            "dt": day(n - 50),
            "ret": _random_return(rng),
            "prediction": _random_return(rng),
            "split": "train" if n < 75 else [None, "unknown", "test", "test"][n % 4],
        }
        for experiment, ticker, n in itertools.product(
            [*EXPERIMENTS, "week"], TICKERS, range(95)
        )
    ]
    return rows + rows[::7]
