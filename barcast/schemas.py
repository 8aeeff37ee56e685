"""Column names and declared schemas of the tables that the jobs read and write."""

# A series has one row per date, so its length is bounded by the calendar regardless of table
# size. This makes it safe to use one window partition or task per series.
TICKER_KEY = ("ticker",)
RUN_KEY = ("experiment", "ticker")

# Unlike a series, a cross-section grows with the number of tickers.
CROSS_SECTION_KEY = ("experiment", "dt")

BAR_KEY = ("ticker", "dt")
TICKER_MONTH_KEY = ("ticker", "month_start")
SCORE_KEY = ("experiment", "ticker", "end_dt")
LINE_KEY = ("fetch_id", "line_no")

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "adj_close")
BAR_SCHEMA = "ticker string, dt date, " + ", ".join(
    f"{name} double" for name in BAR_VALUE_COLUMNS
)
LOADED_BAR_SCHEMA = f"bar_id bigint, {BAR_SCHEMA}, loaded_at timestamp"
# The only columns of a loaded bar needed to compute returns.
CLOSE_COLUMNS = (*BAR_KEY, "bar_id", "close")

WEIGHTS_SCHEMA = (
    "lstm array<struct<w: array<array<float>>, u: array<array<float>>, b: array<float>>>, "
    "dense array<struct<w: array<array<float>>, b: array<float>, activation: string>>"
)

INPUT_SCHEMAS = {
    "symbols": "ticker string, fund string, listed_on date",
    "quote_lines": "fetch_id bigint, ticker string, fetched_at timestamp, line_no int, line string",
    "component_bars": LOADED_BAR_SCHEMA,
    "fund_bars": LOADED_BAR_SCHEMA,
    "experiments": (
        "experiment string, lookback int, lstm_units array<int>, dropout double, "
        "dense array<struct<units: int, activation: string>>, dense_init string, "
        "batch_size int, epochs int, validation_split double, random_state int"
    ),
    "saved_models": (
        f"model_id bigint, experiment string, ticker string, lookback int, {WEIGHTS_SCHEMA}"
    ),
    "window_scores": (
        "score_id bigint, experiment string, ticker string, start_dt date, end_dt date, "
        "prediction float, scored_at timestamp"
    ),
    "stored_predictions": (
        "experiment string, ticker string, row_index bigint, dt date, ret double, "
        "prediction float, split string"
    ),
}
