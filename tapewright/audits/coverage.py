"""Coverage audits: orphan tickers, missing or stale symbol data, and intraday gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, trim, upper, when

from tapewright.functions.times import (
    DAY,
    MINUTE,
    floor_timestamp_ntz,
    seconds_between,
    utc_instant,
)
from tapewright.models.prices import filter_priced_bars
from tapewright.operators.joins import lookup, find_orphan_rows
from tapewright.sources.scratch import materialize


def orphan_price_tickers(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find tickers that have bars but no company row, suggesting any match that differs only in case or padding."""
    traded_tickers = staging.groupBy("ticker").agg(
        count("*").alias("bar_count"),
        F.min("trade_timestamp").alias("first_trade"),
        F.max("trade_timestamp").alias("last_trade"),
    )
    normalized_ticker = upper(trim("ticker")).alias("spelling")
    candidates = dimension.groupBy(normalized_ticker).agg(
        F.min("ticker").alias("likely_ticker")
    )
    orphans = find_orphan_rows(traded_tickers, "ticker", dimension, "ticker").select(
        "*", normalized_ticker
    )
    return lookup(orphans, candidates, "spelling").drop("spelling")


def audit_symbol_coverage(
    tracked_symbols: DataFrame,
    price_staging: DataFrame,
    company_staging: DataFrame,
    max_age: timedelta = DAY,
) -> DataFrame:
    """List symbols from all inputs, flagging price or company data that is missing or lags the latest by over ``max_age``."""
    symbol_records = (
        tracked_symbols.select("ticker", lit(True).alias("is_tracked"))
        .unionByName(
            price_staging.select("ticker", "close_price", "trade_timestamp"),
            allowMissingColumns=True,
        )
        .unionByName(
            company_staging.select("ticker", "ingestion_time"), allowMissingColumns=True
        )
        .filter(col("ticker").isNotNull())
    )
    symbols = materialize(
        symbol_records.groupBy("ticker").agg(
            (count("is_tracked") > 0).alias("is_tracked"),
            count("close_price").alias("bar_count"),
            F.max(when(col("close_price") > 0, col("trade_timestamp"))).alias(
                "last_trade"
            ),
            F.max("ingestion_time").alias("company_loaded_at"),
        )
    )

    def is_stale(timestamp: Column) -> Column:
        age = seconds_between(timestamp, symbols.agg(F.max(timestamp)).scalar())
        return coalesce(age > max_age.total_seconds(), lit(True))

    return symbols.select(
        "*",
        is_stale(utc_instant(col("last_trade"))).alias("stale_price"),
        is_stale(col("company_loaded_at")).alias("stale_company"),
    )


def bar_gaps(staging: DataFrame, min_gap_minutes: int = 5) -> DataFrame:
    """Find gaps of at least ``min_gap_minutes`` between consecutive priced bars per ticker and trade date."""
    minute = col("minute")
    previous_minute = col("previous")
    lagged_bars = (
        filter_priced_bars(staging)
        .withColumn("minute", floor_timestamp_ntz(col("trade_timestamp"), MINUTE))
        .withColumn(
            "previous",
            lag(minute).over(
                Window.partitionBy("ticker", "trade_date").orderBy(minute)
            ),
        )
    )
    missing_minutes = (minute - previous_minute).cast("interval minute").cast("int") - 1
    return lagged_bars.filter(missing_minutes >= min_gap_minutes).select(
        "ticker",
        (previous_minute + MINUTE).alias("gap_start"),
        (minute - MINUTE).alias("gap_end"),
        missing_minutes.alias("missing_minutes"),
    )
