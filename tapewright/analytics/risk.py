"""Risk metrics: realized volatility, maximum drawdown and market beta."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    greatest,
    lit,
    max_by,
    regr_r2,
    regr_slope,
    sqrt,
    struct,
    unix_micros,
    when,
)

from tapewright.analytics.bars import BAR_SERIES_SPEC, closes, minute_returns
from tapewright.functions.times import utc_date
from tapewright.operators.joins import lookup
from tapewright.operators.quantiles import exact_median
from tapewright.operators.rows import top_per_key
from tapewright.operators.series import max_aggregate, with_running_aggregates


def compute_realized_volatility(minute_bars: DataFrame) -> DataFrame:
    """Compute total and downside volatility per ticker and UTC day as the root sum of squared one-minute returns."""
    log_return = col("log_return")
    daily_volatility = (
        minute_returns(minute_bars)
        .groupBy("ticker", "block")
        .agg(
            utc_date("block").alias("trade_date"),
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            sqrt(
                F.sum(when(log_return < 0, log_return * log_return).otherwise(0.0))
            ).alias("downside_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )
    return daily_volatility.drop("block")


def max_drawdown(minute_bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery times."""
    close = col("close_price")
    bars = with_running_aggregates(
        closes(minute_bars),
        BAR_SERIES_SPEC,
        BAR_SERIES_SPEC.earlier_rows,
        peak=max_aggregate(struct(close, _earliest_bar_tiebreaker(), "bar_time")),
        last_at_peak=max_aggregate(struct(close, "bar_time")),
    )
    # A drawdown period starts after a bar at the peak and includes the recovery bar.
    drawdown = 1 - close / col("peak.close_price")
    drawdown_periods = bars.groupBy(
        "ticker", col("last_at_peak.bar_time").alias("fall_start")
    ).agg(
        greatest(F.max(drawdown), lit(0.0)).alias("max_drawdown"),
        F.min("peak.bar_time").alias("peak_time"),
        max_by("bar_time", struct(drawdown, _earliest_bar_tiebreaker())).alias(
            "trough_time"
        ),
        F.min(when(close >= col("peak.close_price"), col("bar_time"))).alias(
            "recovery_time"
        ),
    )
    max_drawdowns = top_per_key(
        drawdown_periods, ["ticker"], [desc("max_drawdown"), asc("fall_start")], 1
    )
    has_drawdown = col("max_drawdown") > 0
    time_cols = (
        when(has_drawdown, col(name)).alias(name)
        for name in ("peak_time", "trough_time", "recovery_time")
    )
    return max_drawdowns.select("ticker", "max_drawdown", *time_cols)


def compute_market_beta(
    minute_bars: DataFrame, min_tickers: int = 5, min_observations: int = 20
) -> DataFrame:
    """Regress each ticker's one-minute returns on the market return, defined as the median return for each minute."""
    returns = minute_returns(minute_bars)
    market_returns = exact_median(returns, "bar_time", "log_return").filter(
        col("count") >= min_tickers
    )
    regressions = (
        lookup(returns, market_returns, "bar_time", "inner")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            when(_is_non_constant("log_return"), regr_slope("log_return", "median"))
            .otherwise(0.0)
            .alias("beta"),
            when(_is_non_constant("log_return"), regr_r2("log_return", "median")).alias(
                "r_squared"
            ),
            _is_non_constant("median").alias("market_varies"),
        )
    )
    return regressions.filter(
        (col("observations") >= min_observations) & col("market_varies")
    ).drop("market_varies")


def _earliest_bar_tiebreaker() -> Column:
    """Return a tiebreaker that makes a max aggregate select the earliest bar."""
    return -unix_micros("bar_time")


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)
