"""Parse raw JSON ticks into typed one-minute bars."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    unix_millis,
    when,
    zeroifnull,
)

from tapewright.functions.documents import is_json_object_fast
from tapewright.functions.evaluation import evaluate_once, unpack_struct
from tapewright.functions.keys import key_part, surrogate_key
from tapewright.functions.numbers import (
    finite_or_null,
    is_finite,
    has_ambiguous_rounding,
    nearest_integer,
    safe_double,
    safe_integer,
)
from tapewright.functions.times import (
    parse_instant,
    parse_wall_clock,
    utc_instant,
    utc_wall_clock,
    format_timestamp_ntz,
)
from tapewright.operators.rows import (
    fail_on_bad_records,
    latest_per_key,
    split_bad_records,
)

# Maps each measure column to its key in the tick JSON document.
MEASURE_KEYS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
}
TICK_SCHEMA = (
    "Open double, High double, Low double, Close double, Volume double, "
    "ticker string, event_time string, processing_time string"
)
PRICES = ("close_price", "open_price", "high_price", "low_price")
MEASURES = (*PRICES, "volume")

# Deduplication order: a bar's highest-sorting version is kept. Ties are common, as a load shares one ingestion time.
VERSION_ORDER = ("ingestion_time", "processing_time", *MEASURES, "trade_timestamp")

BAR_KEY = ("bar_millis", "bar_ticker")
TICK_COLUMNS = (
    "ticker",
    *MEASURES,
    "trade_timestamp",
    "processing_time",
    "ingestion_time",
)
STAGING_COLUMNS = (
    "ticker",
    *MEASURES,
    "trade_timestamp",
    "ingestion_time",
    "transaction_id",
)


def screen_ticks(raw: DataFrame, default: int | None = 0) -> DataFrame:
    """Parse and validate raw ticks, adding typed fields and a rejection ``reason`` (null if valid).

    Missing or invalid measures fall back to ``default``. The event time is returned both as ``trade_timestamp``,
    the producer's wall-clock time, and as ``trade_time``, the instant with the UTC offset applied.
    """
    typed_df = _parse_tick_fields(raw).select(
        *raw.columns,
        "ticker",
        "event_time",
        *(_parse_price(MEASURE_KEYS[name], default).alias(name) for name in PRICES),
        _parse_volume(MEASURE_KEYS["volume"], default).alias("volume"),
        evaluate_once(parse_wall_clock(col("event_time"))).alias("trade_timestamp"),
        parse_instant(col("event_time")).alias("trade_time"),
        parse_wall_clock(col("processing_time")).alias("processing_time"),
    )
    reason = when(
        ~is_json_object_fast(col("record_content"), col("event_time")), "not_object"
    ).when(
        col("event_time").isNotNull() & col("trade_timestamp").isNull(),
        "unreadable_event_time",
    )
    return typed_df.withColumn("reason", reason).drop("event_time")


def parse_ticks(
    raw: DataFrame, default: int | None = 0, strict: bool = False
) -> DataFrame:
    """Return the valid rows from ``screen_ticks``. If ``strict``, an invalid row fails the job."""
    validated_df = screen_ticks(raw, default)
    return (
        fail_on_bad_records(validated_df, "record_content")
        if strict
        else split_bad_records(validated_df).accepted
    )


def transaction_id(ticker_column: str = "ticker") -> Column:
    """Return the bar surrogate key, derived from the ticker and ``trade_timestamp`` at millisecond precision."""
    return surrogate_key(
        col(ticker_column), format_timestamp_ntz(col("trade_timestamp"), 3)
    ).alias("transaction_id")


def bar_key_columns() -> list[Column]:
    """Return the ``BAR_KEY`` columns, a key equivalent to ``transaction_id`` but cheaper to compute and shuffle."""
    key_exprs = unix_millis(utc_instant(col("trade_timestamp"))), key_part(
        col("ticker")
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, BAR_KEY)]


def get_latest_ticks(
    ticks_df: DataFrame, unless_in: DataFrame | None = None
) -> DataFrame:
    """Return the latest tick for each bar with its ``transaction_id``, even if all its measures are 0.

    A bar with a non-null timestamp is excluded if the staging DataFrame ``unless_in`` already contains
    the same version or one ingested later.
    """
    latest_df = latest_per_key(
        ticks_df.select(*TICK_COLUMNS, *bar_key_columns()), BAR_KEY, VERSION_ORDER
    )
    if unless_in is not None:
        latest_df = _exclude_already_staged(latest_df, unless_in)
    return latest_df.select(*TICK_COLUMNS, transaction_id())


def stg_stock_prices(raw: DataFrame) -> DataFrame:
    """Build the price staging table, with one typed row and surrogate key per bar in the raw log."""
    return get_latest_ticks(parse_ticks(raw)).select(*STAGING_COLUMNS)


def filter_priced_bars(staging_df: DataFrame) -> DataFrame:
    """Keep staged bars with a ticker, a timestamp and a positive close price, and add ``trade_date``."""
    is_priced = (
        col("ticker").isNotNull()
        & col("trade_timestamp").isNotNull()
        & (col("close_price") > 0)
    )
    return staging_df.filter(is_priced).withColumn("trade_date", trade_date())


def trade_date() -> Column:
    """Return the date of ``trade_timestamp``, used to partition the price tables."""
    return col("trade_timestamp").cast("date")


def clean_prices(raw: DataFrame) -> DataFrame:
    """Build a stricter staging table: apply UTC offsets, keep missing measures null and prefer ticks with a close."""
    ticks_df = parse_ticks(raw, default=None).dropna(subset=["ticker", "trade_time"])
    order_by = [
        col("close_price").isNotNull(),
        "ingestion_time",
        "processing_time",
        *MEASURES,
    ]
    latest_df = latest_per_key(ticks_df, ["trade_time", "ticker"], order_by)
    return latest_df.select("ticker", "trade_time", *MEASURES, "ingestion_time")


def provider_bars_as_staging(minute_bars_df: DataFrame) -> DataFrame:
    """Convert provider bars with a finite, positive close price to the price staging schema.

    ``ingestion_time`` is null so that writing these rows never advances the high-water mark.
    """
    bars_df = minute_bars_df.filter(
        is_finite("close_price") & (col("close_price") > 0)
    ).select(
        "ticker",
        *(zeroifnull(finite_or_null(col(price))).alias(price) for price in PRICES),
        zeroifnull(nearest_integer(col("volume"))).alias("volume"),
        utc_wall_clock("bar_time").alias("trade_timestamp"),
    )
    return bars_df.distinct().select(
        "*", lit(None).cast("timestamp").alias("ingestion_time"), transaction_id()
    )


def _exclude_already_staged(latest_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    compare_columns = ("ticker", *MEASURES, "trade_timestamp", "ingestion_time")
    existing_df = staging_df.select(*compare_columns, *bar_key_columns())
    # An equi-join on the deduplication window's keys reuses its shuffle and sort. A null-safe join would repeat both.
    key_conditions = [
        col(f"latest.{name}") == col(f"staged.{name}") for name in BAR_KEY
    ]
    is_unchanged = reduce(
        and_,
        (
            col(f"latest.{name}").eqNullSafe(col(f"staged.{name}"))
            for name in compare_columns
        ),
    )
    is_older = col("latest.ingestion_time") < col("staged.ingestion_time")
    return latest_df.alias("latest").join(
        existing_df.alias("staged"),
        [*key_conditions, is_unchanged | is_older],
        "left_anti",
    )


def _parse_tick_fields(raw: DataFrame) -> DataFrame:
    """Add the ``TICK_SCHEMA`` fields, plus the measures as strings in ``texts`` for ticks that do not match it.

    Nearly all measures are JSON numbers, which parse directly to doubles. A tick is reparsed only if it has
    another type of value, or to get ``exact_volume`` when a double could round the volume incorrectly.
    ``from_json`` prevents whole-stage code generation for its operator, so all the calls are grouped here.
    """
    tick = from_json(
        "record_content",
        f"{TICK_SCHEMA}, _misfit string",
        {"columnNameOfCorruptRecord": "_misfit"},
    )
    raw_values = from_json(
        "_misfit", ", ".join(f"{key} string" for key in MEASURE_KEYS.values())
    )
    volume_key = MEASURE_KEYS["volume"]
    exact_volume = from_json("record_content", f"{volume_key} decimal(38,0)")[
        volume_key
    ].try_cast("long")
    reparsed_columns = {
        "texts": raw_values,
        "exact_volume": when(has_ambiguous_rounding(col(volume_key)), exact_volume),
    }
    return raw.select("*", unpack_struct(tick)).withColumns(reparsed_columns)


def _parse_price(key: str, default: int | None) -> Column:
    return coalesce(finite_or_null(col(key)), safe_double(col("texts")[key], default))


def _parse_volume(key: str, default: int | None) -> Column:
    volume = col(key)
    rounded_volume = when(
        has_ambiguous_rounding(volume), col("exact_volume")
    ).otherwise(nearest_integer(volume))
    return coalesce(rounded_volume, safe_integer(col("texts")[key], default))
