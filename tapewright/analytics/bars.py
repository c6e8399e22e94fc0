"""Clean and deduplicate the provider's one-minute bars for time-series analysis."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lag,
    log,
    struct,
    when,
)

from tapewright.functions.numbers import finite_or_null, is_finite
from tapewright.functions.times import (
    DAY,
    MINUTE,
    floor_timestamp,
    seconds_between,
    shift_timestamp,
)
from tapewright.operators.series import Series

# A ticker's bars in time order. ``block`` is the start of the time bucket that contains the bar.
BAR_SERIES_SPEC = Series(keys=("ticker",), block="block", order="bar_time")
# For multi-day calculations, longer blocks reduce the state carried between blocks.
LONG_BLOCK_DURATION = 28 * DAY


def all_positive(*columns: str) -> Column:
    """Check that all the given columns are finite and positive."""
    return reduce(and_, ((col(name) > 0) & is_finite(name) for name in columns))


def has_valid_volume() -> Column:
    """Check that ``volume`` is finite and non-negative."""
    return (col("volume") >= 0) & is_finite("volume")


def deduplicate_bars(
    minute_bars: DataFrame, measures: Sequence[str], block_duration: timedelta = DAY
) -> DataFrame:
    """Return distinct bars with their ``block`` and the given measures. NaN and infinite values become null."""
    return _deduplicate_by_block(
        minute_bars.withColumn("block", floor_timestamp("bar_time", block_duration)),
        measures,
    )


def closes(minute_bars: DataFrame, block_duration: timedelta = DAY) -> DataFrame:
    """Return deduplicated bars that have a finite, positive ``close_price``."""
    return deduplicate_bars(
        minute_bars.filter(all_positive("close_price")), ["close_price"], block_duration
    )


def minute_returns(
    minute_bars: DataFrame, block_duration: timedelta = DAY
) -> DataFrame:
    """Compute the ``log_return`` of each bar whose ticker has a valid close exactly one minute earlier."""
    # Replicate each block's last minute into the next block as a lookback row, which produces no return there.
    current_block = floor_timestamp("bar_time", block_duration)
    next_minute_block = floor_timestamp(
        shift_timestamp("bar_time", MINUTE), block_duration
    )
    blocks = explode(
        when(current_block == next_minute_block, array(current_block)).otherwise(
            array(current_block, next_minute_block)
        )
    )
    priced_bars = minute_bars.filter(all_positive("close_price")).withColumn(
        "block", blocks
    )
    elapsed = seconds_between(
        lag("bar_time").over(BAR_SERIES_SPEC.in_block), "bar_time"
    )
    ratio = col("close_price") / lag("close_price").over(BAR_SERIES_SPEC.in_block)
    log_return = when(elapsed == MINUTE.total_seconds(), log(ratio)).alias("log_return")
    returns = _deduplicate_by_block(priced_bars, ["close_price"]).select(
        "ticker", "block", "bar_time", log_return
    )
    return returns.filter(col("log_return").isNotNull())


def _deduplicate_by_block(bars: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Deduplicate and partition by ticker and block in one shuffle, so per-block windows need no further shuffle.

    Duplicates are combined map-side, and each collected set is bounded by the number of minutes in its block.
    """
    bar = struct(
        "bar_time", *(finite_or_null(col(name)).alias(name) for name in measures)
    )
    # Filter null keys explicitly: a join on the blocks would infer this for one side only, preventing exchange reuse.
    keyed_bars = bars.filter(col("ticker").isNotNull() & col("block").isNotNull())
    blocks = keyed_bars.groupBy(BAR_SERIES_SPEC.block_keys).agg(
        collect_set(bar).alias("bars")
    )
    return blocks.select(*BAR_SERIES_SPEC.block_keys, inline("bars"))
