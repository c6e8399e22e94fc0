"""Named queries that fit the models on a data directory. ``model_path`` defaults to a scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapewright.analytics.bars import LONG_BLOCK_DURATION, minute_returns
from tapewright.learning import (
    anomalies,
    factors,
    forecasts,
    garch,
    sector_text,
    segments,
)
from tapewright.models import views
from tapewright.sources import datasets
from tapewright.sources.scratch import create_scratch_folder

# The forecast queries train on the bars before this time and are tested on the rest.
TRAINING_CUTOFF = datetime(2026, 2, 17, tzinfo=UTC)


def predict_sector(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a classifier on business descriptions and predict each company's sector."""
    companies = sector_text.build_description_dataset(
        datasets.company_log(spark, data_dir), views.dimension(spark, data_dir)
    )
    return sector_text.predict_sector(
        companies, model_path or _create_temp_model_path(spark)
    ).report("predict_sector")


def forecast_bar_volume(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast each bar's volume from the ticker's trading history."""
    bars = datasets.minute_bars(spark, data_dir)
    return forecasts.forecast_bar_volume(
        bars, cutoff, model_path or _create_temp_model_path(spark)
    ).report("forecast_bar_volume")


def predict_next_move(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Estimate the probability that a ticker's next one-minute close is higher."""
    bars = datasets.minute_bars(spark, data_dir)
    return forecasts.predict_next_move(
        bars, cutoff, model_path or _create_temp_model_path(spark)
    ).report("predict_next_move")


def cluster_trading_profiles(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Segment the tickers into five clusters by activity, volume and price range."""
    profiles = segments.build_trading_profiles(datasets.minute_bars(spark, data_dir))
    return segments.cluster_profiles(
        profiles, model_path or _create_temp_model_path(spark)
    )


def return_factor_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Decompose daily returns into a three-factor common component and a ticker-specific residual."""
    returns = factors.compute_session_returns(datasets.minute_bars(spark, data_dir))
    return factors.fit_factor_model(
        returns, model_path or _create_temp_model_path(spark)
    )


def garch_volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each ticker's one-minute returns, and forecast its next variance."""
    return garch.forecast_garch_variance(
        minute_returns(datasets.minute_bars(spark, data_dir), LONG_BLOCK_DURATION)
    )


def anomalous_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar against its ticker's typical price moves and volumes to detect likely bad prints."""
    return anomalies.score_bar_anomalies(datasets.minute_bars(spark, data_dir))


def _create_temp_model_path(spark: SparkSession) -> str:
    return (create_scratch_folder(spark, "model") / "model").path
