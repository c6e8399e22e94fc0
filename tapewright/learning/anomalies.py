"""Anomaly detection that distinguishes erroneous bars from genuine price moves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tapewright.analytics.bars import (
    BAR_SERIES_SPEC,
    LONG_BLOCK_DURATION,
    deduplicate_bars,
)
from tapewright.functions.times import MINUTE, seconds_between, utc_date
from tapewright.operators.joins import lookup
from tapewright.operators.series import with_neighbours

# Median absolute deviation and interquartile range of a normal distribution, in standard deviations.
MAD_PER_STDDEV = 0.6745
IQR_PER_STDDEV = 1.349
# Lower bounds on the deviations, so that small changes in a low-volatility ticker are not scored as outliers.
MIN_RETURN_DEVIATION = 0.0005
MIN_VOLUME_DEVIATION = 0.5
INVALID_BAR_SCORE = 1_000.0
# Prices do not follow a random walk while the market is closed, so overnight gaps are capped at this many minutes.
OVERNIGHT_GAP_MINUTES = 15


def score_bar_anomalies(minute_bars: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Score each bar using robust z-scores relative to its ticker's baseline.

    ``reversal_score`` measures a jump reversed by the next bar with a valid price, even on a later day, so a sustained
    move scores 0. ``range_score`` measures how far the close falls outside the bar's low-high range, and is
    ``INVALID_BAR_SCORE`` for a non-positive close. ``volume_score`` measures how far log volume exceeds its median.
    Missing values score 0. An erroneous close raises both price scores, so ``anomaly_score`` is the greater of their
    sum and ``volume_score``. ``is_suspect`` flags bars whose ``anomaly_score`` exceeds ``threshold``.
    """
    measures = ["high_price", "low_price", "close_price", "volume"]
    quote = col("quote")
    valid_quote = when(col("close_price") > 0, struct("bar_time", "close_price"))
    bars_with_quotes = deduplicate_bars(
        minute_bars, measures, LONG_BLOCK_DURATION
    ).withColumn("quote", valid_quote)
    bars = with_neighbours(bars_with_quotes, BAR_SERIES_SPEC, "quote").withColumns(
        {
            "move_in": _time_scaled_log_return(col("before"), quote),
            "move_out": _time_scaled_log_return(quote, col("after")),
            "log_volume": when(col("volume") >= 0, log1p("volume")),
        }
    )
    current_return = col("move_in")
    next_return = col("move_out")
    log_close = log("close_price")
    reversal = when(
        current_return * next_return < 0,
        least(F.abs(current_return), F.abs(next_return)),
    )
    range_excess = greatest(log_close - log("high_price"), log("low_price") - log_close)
    is_invalid_close = col("close_price") <= 0
    z_scores = {
        "reversal_score": reversal / col("return_deviation"),
        "range_score": when(is_invalid_close, INVALID_BAR_SCORE).otherwise(
            range_excess / col("return_deviation")
        ),
        "volume_score": (col("log_volume") - col("usual_volume"))
        / col("volume_deviation"),
    }
    scores = (greatest(value, lit(0.0)).alias(name) for name, value in z_scores.items())
    return (
        lookup(bars, _compute_ticker_baselines(bars), "ticker")
        .select("ticker", "bar_time", "close_price", "volume", *scores)
        .withColumn(
            "anomaly_score",
            greatest(col("reversal_score") + col("range_score"), "volume_score"),
        )
        .withColumn("is_suspect", col("anomaly_score") > threshold)
    )


def _compute_ticker_baselines(bars: DataFrame) -> DataFrame:
    """Compute each ticker's median log volume and deviations, using quantiles for robustness to outliers."""
    median_abs_return = percentile_approx(F.abs("move_in"), 0.5, 1_000)
    quartiles = percentile_approx("log_volume", [0.25, 0.5, 0.75], 1_000)
    volume_stddev = (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV
    return bars.groupBy("ticker").agg(
        greatest(median_abs_return / MAD_PER_STDDEV, lit(MIN_RETURN_DEVIATION)).alias(
            "return_deviation"
        ),
        quartiles[1].alias("usual_volume"),
        greatest(volume_stddev, lit(MIN_VOLUME_DEVIATION)).alias("volume_deviation"),
    )


def _time_scaled_log_return(start: Column, end: Column) -> Column:
    """Compute the log return between two bars, scaled to one minute by the square-root-of-time rule."""
    minutes = (
        seconds_between(start["bar_time"], end["bar_time"]) / MINUTE.total_seconds()
    )
    is_overnight = utc_date(start["bar_time"]) != utc_date(end["bar_time"])
    minutes = least(minutes, when(is_overnight, OVERNIGHT_GAP_MINUTES))
    return try_divide(log(end["close_price"] / start["close_price"]), sqrt(minutes))
