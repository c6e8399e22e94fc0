"""Resample bars to coarser candles or a regular time grid."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    try_sum,
    unix_micros,
)

from tapewright.analytics.bars import (
    BAR_SERIES_SPEC,
    all_positive,
    closes,
    deduplicate_bars,
)
from tapewright.functions.times import MINUTE, floor_timestamp, to_micros
from tapewright.models.prices import MEASURES, PRICES, filter_priced_bars


def filter_complete_bars(staging: DataFrame) -> DataFrame:
    """Keep the priced bars whose four OHLC prices are finite and positive, since 0 marks a missing price."""
    return filter_priced_bars(staging).filter(all_positive(*PRICES))


def volume_or_zero() -> Column:
    """Return the bar's volume, treating null or negative values as 0."""
    return greatest("volume", lit(0))


def build_candle_aggregates(time_col: str) -> list[Column]:
    """Build the OHLCV and bar count aggregates for a group of bars ordered by ``time_col``.

    If erroneous volumes overflow a 64-bit sum, the volume is null and the job does not fail.
    """
    return [
        min_by("open_price", time_col).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", time_col).alias("close_price"),
        try_sum(volume_or_zero()).alias("volume"),
        count("*").alias("bar_count"),
    ]


def daily_candles(staging: DataFrame) -> DataFrame:
    """Aggregate bars into one candle per ticker and trade date, with a VWAP based on close prices."""
    *ohlcv, bar_count = build_candle_aggregates("trade_timestamp")
    vwap = try_divide(
        F.sum(col("close_price") * volume_or_zero()),
        F.sum(volume_or_zero().cast("double")),
    )
    return (
        filter_complete_bars(staging)
        .groupBy("ticker", "trade_date")
        .agg(*ohlcv, vwap.alias("vwap"), bar_count)
    )


def resample_bars(
    minute_bars: DataFrame, widths: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Resample bars into clock-aligned candles for each window width, given in minutes."""
    block_duration = math.lcm(24 * 60, *widths) * MINUTE
    bars = deduplicate_bars(
        minute_bars.filter(all_positive(*PRICES)), MEASURES, block_duration
    )
    windows = [
        struct(
            lit(width).alias("width_minutes"),
            floor_timestamp("bar_time", width * MINUTE).alias("window_start"),
        )
        for width in widths
    ]
    # No window crosses a block boundary, so also grouping by block gives the same result and avoids a shuffle.
    groups = bars.select("*", inline(array(*windows))).groupBy(
        "ticker", "block", "width_minutes", "window_start"
    )
    return groups.agg(*build_candle_aggregates("bar_time")).drop("block")


def forward_fill_prices(
    minute_bars: DataFrame, step: timedelta = 5 * MINUTE
) -> DataFrame:
    """Forward-fill the close at every multiple of ``step`` between a ticker's first and last bar of each day."""
    step_micros = lit(to_micros(step))
    bar_micros = unix_micros("bar_time")
    # Each bar fills the grid points from its own timestamp (inclusive) to the next bar's (exclusive).
    fill_ranges = closes(minute_bars).withColumns(
        {
            "first": bar_micros + pmod(-bar_micros, step_micros),
            "last": coalesce(
                lead(bar_micros).over(BAR_SERIES_SPEC.in_block) - 1, bar_micros
            ),
        }
    )
    grid_points = fill_ranges.filter(col("first") <= col("last")).withColumn(
        "point", explode(sequence("first", "last", step_micros))
    )
    return grid_points.select(
        "ticker",
        timestamp_micros("point").alias("grid_time"),
        "close_price",
        col("bar_time").alias("source_time"),
        (bar_micros < col("point")).alias("is_filled"),
    )
