"""Named queries that apply the data model to the raw logs in a data directory without persisting results."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.models import companies, marts, prices, views
from tapewright.sources import datasets


def clean_prices_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars normalised to UTC. A resent tick without a price never overwrites a priced one."""
    return prices.clean_prices(datasets.price_log(spark, data_dir))


def company_last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per company with the latest non-null value of each attribute."""
    return companies.get_last_known_values(views.snapshots(spark, data_dir))


def prices_with_company_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to its point-in-time company attributes to avoid look-ahead bias."""
    return marts.prices_with_company_as_of(
        views.price_staging(spark, data_dir), views.snapshots(spark, data_dir)
    )
