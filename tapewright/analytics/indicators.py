"""Per-bar technical indicators. No value depends on data from a later day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tapewright.analytics.bars import (
    BAR_SERIES_SPEC,
    LONG_BLOCK_DURATION,
    all_positive,
    closes,
    deduplicate_bars,
    has_valid_volume,
)
from tapewright.analytics.candles import volume_or_zero
from tapewright.functions.evaluation import evaluate_once
from tapewright.functions.times import MINUTE
from tapewright.operators.series import (
    Series,
    max_aggregate,
    max_block_rows,
    sum_aggregate,
    with_decayed_sums,
    with_running_aggregates,
    with_lookback,
)

# Same as BAR_SERIES_SPEC, but ordered by each bar's zero-based position.
_INDEXED_SERIES_SPEC = Series(BAR_SERIES_SPEC.keys, BAR_SERIES_SPEC.block, "position")


def compute_bollinger_bands(
    minute_bars: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average of the last ``length`` closes, with bands at ``num_stddevs`` standard deviations."""
    window = BAR_SERIES_SPEC.in_block.rowsBetween(1 - length, 0)
    has_full_window = row_number().over(BAR_SERIES_SPEC.in_block) >= length
    bars = with_lookback(
        closes(minute_bars, LONG_BLOCK_DURATION), BAR_SERIES_SPEC, length - 1
    ).withColumns(
        {
            "moving_average": when(has_full_window, avg("close_price").over(window)),
            "width": num_stddevs * stddev_pop("close_price").over(window),
        }
    )
    average = col("moving_average")
    width = col("width")
    return bars.filter(~col("is_lookback")).select(
        "ticker",
        "bar_time",
        "close_price",
        average,
        (average + width).alias("upper_band"),
        (average - width).alias("lower_band"),
    )


def detect_volume_spikes(
    minute_bars: DataFrame, length: int = 20, factor: float = 5.0
) -> DataFrame:
    """Return bars whose volume exceeds ``factor`` times the median of the preceding ``length`` bars."""
    bars = deduplicate_bars(
        minute_bars.filter(has_valid_volume()), ["volume"], LONG_BLOCK_DURATION
    )
    recent_volumes = sort_array(
        array(
            *(
                lag("volume", offset + 1).over(BAR_SERIES_SPEC.in_block)
                for offset in range(length)
            )
        )
    )
    windowed_bars = with_lookback(bars, BAR_SERIES_SPEC, length).withColumn(
        "recent", recent_volumes
    )
    volume = col("volume")
    baseline = col("baseline")
    sorted_volumes = col("recent")
    # Nulls sort first, so a non-null first element means the lookback window is full.
    median = when(
        sorted_volumes[0].isNotNull(),
        (sorted_volumes[(length - 1) // 2] + sorted_volumes[length // 2]) / 2,
    )
    bars_with_baseline = windowed_bars.filter(~col("is_lookback")).withColumn(
        "baseline", evaluate_once(median)
    )
    spikes = bars_with_baseline.filter((baseline > 0) & (volume > factor * baseline))
    return spikes.select(
        "ticker", "bar_time", volume, baseline, (volume / baseline).alias("spike_ratio")
    )


def running_vwap(minute_bars: DataFrame) -> DataFrame:
    """Compute the cumulative VWAP of the typical price since the start of each bar's UTC day."""
    price_cols = ["high_price", "low_price", "close_price"]
    bars = deduplicate_bars(
        minute_bars.filter(all_positive(*price_cols)), [*price_cols, "volume"]
    )
    typical_price = (col("high_price") + col("low_price") + col("close_price")) / 3
    running_window = BAR_SERIES_SPEC.in_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day_window = BAR_SERIES_SPEC.in_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume = F.sum(volume_or_zero())
    return bars.select(
        "ticker",
        "bar_time",
        volume.over(running_window).alias("running_volume"),
        try_divide(
            F.sum(typical_price * volume_or_zero()).over(running_window),
            volume.over(running_window),
        ).alias("running_vwap"),
        try_divide(volume.over(running_window), volume.over(day_window)).alias(
            "volume_share"
        ),
    )


def macd_signal(
    minute_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD), and its EMA (the signal line).

    An EMA equals the close minus an exponentially decayed sum of price changes. The EMA of such a sum is proportional
    to its difference from the sum with the second decay factor, so three decayed sums yield every output column.
    """
    if signal in (fast, slow):
        raise ValueError("The signal span must differ from the other two")
    decays = {
        name: 1 - 2 / (span + 1)
        for name, span in {"fast": fast, "slow": slow, "signal": signal}.items()
    }
    terms = {name: (decay * col("change"), decay) for name, decay in decays.items()}
    decayed_sums = with_decayed_sums(
        _compute_price_changes(minute_bars, min(decays.values())),
        _INDEXED_SERIES_SPEC,
        terms,
    )

    def compute_signal_ema(name: str) -> Column:
        input_decay = decays[name]
        signal_decay = decays["signal"]
        return (
            (col(name) - col("signal"))
            * input_decay
            * (1 - signal_decay)
            / (input_decay - signal_decay)
        )

    return decayed_sums.select(
        "ticker",
        "bar_time",
        (col("close_price") - col("fast")).alias("ema_fast"),
        (col("close_price") - col("slow")).alias("ema_slow"),
        (col("slow") - col("fast")).alias("macd"),
        (compute_signal_ema("slow") - compute_signal_ema("fast")).alias("signal_line"),
    )


def relative_strength_index(minute_bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's RSI: the smoothed gain as a percentage of the smoothed gain plus the smoothed loss."""
    decay = 1 - 1 / length
    position = col("position")
    change = col("change")
    # The seed value is a simple mean, so scale its terms up to offset the decay applied during the warm-up period.
    weight = F.pow(decay, least(position - length, lit(0))) / length
    moves = {"gain": change, "loss": -change}
    terms = {
        name: (greatest(move, lit(0.0)) * weight, decay) for name, move in moves.items()
    }
    averages = with_decayed_sums(
        _compute_price_changes(minute_bars, decay), _INDEXED_SERIES_SPEC, terms
    )
    gain_ratio = coalesce(try_divide("gain", col("gain") + col("loss")), lit(0.5))
    return averages.select(
        "ticker",
        "bar_time",
        "close_price",
        when(position >= length, 100 * gain_ratio).alias("rsi"),
    )


def _compute_price_changes(minute_bars: DataFrame, decay: float) -> DataFrame:
    """Return closes with their ``position`` in the ticker's series and price ``change``, both 0 on the first bar."""
    bars = with_running_aggregates(
        closes(minute_bars, min(max_block_rows(decay) * MINUTE, LONG_BLOCK_DURATION)),
        BAR_SERIES_SPEC,
        BAR_SERIES_SPEC.earlier_rows,
        position=sum_aggregate(lit(1)),
        previous=max_aggregate(struct("bar_time", "close_price")),
    )
    return bars.withColumn(
        "change", zeroifnull(col("close_price") - col("previous.close_price"))
    )
