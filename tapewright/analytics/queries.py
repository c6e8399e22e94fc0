"""Named queries that compute the market analytics from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.analytics import (
    bars,
    candles,
    daily,
    indicators,
    relations,
    risk,
    sectors,
)
from tapewright.models import views
from tapewright.sources import datasets


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged bars into daily OHLCV candles with VWAP."""
    return candles.daily_candles(views.price_staging(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the bar history into 5, 15 and 60 minute candles."""
    return candles.resample_bars(datasets.minute_bars(spark, data_dir))


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill irregularly spaced closes onto a regular five-minute grid."""
    return candles.forward_fill_prices(datasets.minute_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily close with its daily and cumulative return."""
    return daily.daily_returns(views.price_staging(spark, data_dir))


def latest_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company with its latest price and its change since the previous day's close."""
    return daily.latest_quote_board(
        views.price_staging(spark, data_dir), views.dimension(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers, new highs and new lows per minute."""
    return daily.market_breadth(views.price_staging(spark, data_dir))


def top_movers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three gainers and losers per sector and day."""
    return sectors.rank_top_movers(
        daily_returns(spark, data_dir), views.dimension(spark, data_dir)
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index per sector and currency, weighted by market capitalisation."""
    return sectors.sector_index(
        daily_returns(spark, data_dir), views.dimension(spark, data_dir)
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily traded volume and value by industry, sector and currency."""
    return sectors.turnover_rollup(
        views.price_staging(spark, data_dir), views.dimension(spark, data_dir)
    )


def approx_sector_tail_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles of one-minute returns per sector and day, as a measure of value at risk."""
    returns = bars.minute_returns(datasets.minute_bars(spark, data_dir))
    return sectors.estimate_sector_tail_returns(
        returns, views.dimension(spark, data_dir)
    )


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bar moving average with Bollinger Bands at two standard deviations."""
    return indicators.compute_bollinger_bands(datasets.minute_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose volume exceeds five times the ticker's trailing median."""
    return indicators.detect_volume_spikes(datasets.minute_bars(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume-weighted average price since the start of its day."""
    return indicators.running_vwap(datasets.minute_bars(spark, data_dir))


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 and 26 bar EMAs, their difference (MACD) and its signal line."""
    return indicators.macd_signal(datasets.minute_bars(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed 14-bar relative strength index."""
    return indicators.relative_strength_index(datasets.minute_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily realized volatility from its one-minute returns."""
    return risk.compute_realized_volatility(datasets.minute_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery time."""
    return risk.max_drawdown(datasets.minute_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the overall market."""
    return risk.compute_market_beta(datasets.minute_bars(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top three industry peers by return correlation."""
    return relations.find_correlated_peers(
        datasets.minute_bars(spark, data_dir), views.dimension(spark, data_dir)
    )


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into connected components of strongly correlated peers."""
    return relations.cluster_correlated_tickers(
        datasets.minute_bars(spark, data_dir), correlated_peers(spark, data_dir)
    )


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve share classes and cross-listings to one issuer by company name and website."""
    return relations.group_tickers_by_issuer(views.snapshots(spark, data_dir))
