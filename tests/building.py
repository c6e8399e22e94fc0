"""Helpers to build small test inputs and collect results as Python values. All tickers and companies are fictional."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewright.sources.datasets import (
    BAR_SCHEMA,
    DOC_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_SCHEMA,
)

POLLED_TICKERS = (
    "zqva",
    "xqbr",
    "qzlm",
    "zxko",
    "qxte",
    "xzpu",
    "zqnd",
    "qzwi",
    "xqgy",
    "zxhf",
)
FRAME_FIELDS = ("open", "high", "low", "close", "volume")


def frame_schema(tickers: Iterable[str]) -> str:
    ticker_columns = ", ".join(
        f"`{ticker}_{field}` double" for ticker in tickers for field in FRAME_FIELDS
    )
    return f"poll_id bigint, polled_at timestamp, bar_time timestamp, {ticker_columns}"


DATASET_SCHEMAS = {
    "stock_prices_json": RAW_SCHEMA,
    "company_info_json": RAW_SCHEMA,
    "tick_messages": MESSAGE_SCHEMA,
    "staged_lines": LINE_SCHEMA,
    "minute_bars": BAR_SCHEMA,
    "bar_frames": frame_schema(POLLED_TICKERS),
    "company_docs": DOC_SCHEMA,
    "tracked_symbols": "ticker string",
}


def naive_datetime(text: str) -> datetime:
    """Parse a string such as ``02-03 14:30`` as a naive datetime in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def at(text: str) -> datetime:
    """Return ``naive_datetime(text)`` as a timezone-aware UTC datetime."""
    return naive_datetime(text).replace(tzinfo=UTC)


def tick(
    ticker: str | None, time: str | None, close: object = None, **others: object
) -> str:
    return json.dumps(
        {
            "ticker": ticker,
            "event_time": time and str(at(time)),
            "Close": close,
            **others,
        }
    )


def envelope(
    ticker: str | None, extracted_at: str | None = None, **document: object
) -> str:
    return json.dumps(
        {"ticker": ticker, "raw_data": document, "extracted_at": extracted_at}
    )


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def write_data_folder(folder: Path, datasets: Mapping[str, list[tuple]]) -> str:
    """Write every dataset to the folder as Parquet. Omitted datasets are written as empty tables."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, datasets.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_tuples(rows: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as a list of row tuples, with timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(rows: DataFrame, *columns: Column | str) -> Counter:
    """Return the result of ``collect_tuples`` as a multiset, for order-insensitive comparison."""
    return Counter(collect_tuples(rows, *columns))


def collect_dict(rows: DataFrame, key: Column | str, value: Column | str) -> dict:
    """Collect two columns as a dict mapping ``key`` to ``value``. Keys must be unique."""
    pairs = collect_tuples(rows, key, value)
    assert len(dict(pairs)) == len(pairs), f"Repeated keys in {pairs}"
    return dict(pairs)
