"""Models computed directly from a data directory's raw logs, for reports that run without a persisted data lake."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.models import companies, marts, prices
from tapewright.sources import datasets


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid parsed ticks, including resent duplicates."""
    return prices.parse_ticks(datasets.price_log(spark, data_dir))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid parsed company snapshots, including superseded ones."""
    return companies.parse_companies(datasets.company_log(spark, data_dir))


def price_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar."""
    return prices.stg_stock_prices(datasets.price_log(spark, data_dir))


def company_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each ticker."""
    return companies.stg_company_info(datasets.company_log(spark, data_dir))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension, with each ticker's surrogate key and current attributes."""
    return marts.dim_company(company_staging(spark, data_dir))
