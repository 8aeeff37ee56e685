"""Builders for small synthetic test DataFrames."""

import datetime
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.schemas import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")
RUN_SCHEMA = "experiment string, ticker string, dt date, ret double, prediction double"
HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"


def day(number: int) -> datetime.date:
    return datetime.date(2010, 1, 1) + datetime.timedelta(days=int(number))


def make_timestamp(minutes: int) -> datetime.datetime:
    return datetime.datetime(2017, 4, 3, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=minutes
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_loaded_bars(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a `component_bars` DataFrame from `(bar_id, ticker, dt, close)` tuples."""
    bars = [
        (bar_id, ticker, dt, 1.0, 1.0, 1.0, close, 1.0, close, make_timestamp(bar_id))
        for bar_id, ticker, dt, close in rows
    ]
    return table(spark, "component_bars", bars)


def make_quote_lines(
    fetch_id: int, ticker: str, minutes: int, *lines: str
) -> list[tuple]:
    """Build the `quote_lines` rows for one file."""
    return [
        (fetch_id, ticker, make_timestamp(minutes), n, line)
        for n, line in enumerate(lines, start=1)
    ]


def quote(date: datetime.date, close: float) -> str:
    return f"{date},1,2,0.5,{close},100,{close}"


def make_returns(
    spark: SparkSession, series: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build `ticker, dt, ret` rows on consecutive days, converting NaN to null."""
    rows = [
        (ticker, day(n), None if np.isnan(ret) else float(ret))
        for ticker, values in series.items()
        for n, ret in enumerate(values)
    ]
    return table(spark, "ticker string, dt date, ret double", rows)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in df.orderBy(*(order_by or ["dt"])).collect()]
