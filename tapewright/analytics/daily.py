"""Daily closes, daily returns, latest quotes and market breadth from price staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lag, max_by

from tapewright.models.prices import filter_priced_bars
from tapewright.operators.series import Series

_DAILY_SERIES_SPEC = Series(
    keys=("ticker",), block="trade_date", order="trade_timestamp"
)


def compute_daily_closes(staging: DataFrame) -> DataFrame:
    """Return the last valid close, its timestamp, and the highest and lowest close per ticker and trade date."""
    return (
        filter_priced_bars(staging)
        .groupBy("ticker", "trade_date")
        .agg(
            max_by("close_price", "trade_timestamp").alias("close_price"),
            F.max("trade_timestamp").alias("last_trade"),
            F.max("close_price").alias("highest_close"),
            F.min("close_price").alias("lowest_close"),
        )
    )


def daily_returns(staging: DataFrame) -> DataFrame:
    """Compute each ticker's daily close, return since its previous trade date, and cumulative return."""
    date_window = _DAILY_SERIES_SPEC.over_blocks
    close = col("close_price")
    return compute_daily_closes(staging).select(
        "ticker",
        "trade_date",
        close,
        lag("trade_date").over(date_window).alias("previous_date"),
        lag(close).over(date_window).alias("previous_close"),
        (close / lag(close).over(date_window) - 1).alias("daily_return"),
        (close / first(close).over(date_window) - 1).alias("cumulative_return"),
    )


def latest_quote_board(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return every company with its latest valid price, change from the previous daily close, and period range."""
    daily_closes = compute_daily_closes(staging).withColumn(
        "previous_close", lag("close_price").over(_DAILY_SERIES_SPEC.over_blocks)
    )
    last_price = max_by("close_price", "trade_date")
    previous_close = max_by("previous_close", "trade_date")
    quotes = daily_closes.groupBy("ticker").agg(
        F.max("last_trade").alias("last_trade"),
        last_price.alias("last_price"),
        previous_close.alias("previous_close"),
        (last_price / previous_close - 1).alias("change_ratio"),
        F.max("highest_close").alias("period_high"),
        F.min("lowest_close").alias("period_low"),
    )
    companies = dimension.dropna(subset="ticker").select(
        "ticker", "company_name", "sector", "currency"
    )
    return companies.join(quotes, "ticker", "left")


def market_breadth(staging: DataFrame) -> DataFrame:
    """Count tickers per minute that are above, below or at their previous close, or at a new intraday high or low."""
    series_spec = _DAILY_SERIES_SPEC
    close = col("close_price")
    previous_closes = daily_returns(staging).select(
        *series_spec.block_keys, "previous_close"
    )
    bars = filter_priced_bars(staging).join(
        previous_closes, series_spec.block_keys, "left"
    )
    bars_with_range = bars.withColumns(
        {
            "high": F.max(close).over(series_spec.earlier_rows),
            "low": F.min(close).over(series_spec.earlier_rows),
        }
    )
    return bars_with_range.groupBy("trade_timestamp").agg(
        count("*").alias("tickers"),
        count_if(close > col("previous_close")).alias("advancing"),
        count_if(close < col("previous_close")).alias("declining"),
        count_if(close == col("previous_close")).alias("unchanged"),
        count_if(close > col("high")).alias("new_highs"),
        count_if(close < col("low")).alias("new_lows"),
    )
