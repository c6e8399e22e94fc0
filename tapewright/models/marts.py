"""Star schema models: the company dimension, the price fact table and their data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tapewright.functions.keys import surrogate_key
from tapewright.functions.times import utc_instant
from tapewright.models.companies import ATTRIBUTES, get_latest_snapshots_per_load
from tapewright.operators.checks import NotNull, Relationship, Unique, run_checks
from tapewright.operators.joins import join_as_of, lookup
from tapewright.operators.rows import latest_per_key

DIMENSION = "dim_company"
FACT = "fact_stock_prices"

MART_CHECKS = (
    Unique(DIMENSION, "company_pk"),
    NotNull(DIMENSION, "company_pk"),
    Unique(FACT, "transaction_id"),
    NotNull(FACT, "transaction_id"),
    NotNull(FACT, "company_pk"),
    Relationship(FACT, "company_pk", parent=DIMENSION, parent_column="company_pk"),
)


def company_pk() -> Column:
    """Return the company surrogate key, derived from ``ticker``."""
    return surrogate_key(col("ticker")).alias("company_pk")


def dim_company(staging_df: DataFrame) -> DataFrame:
    """Build an SCD Type 1 dimension of each ticker's current attributes, including companies without prices."""
    current_df = latest_per_key(staging_df, ["ticker"], ["ingestion_time", *ATTRIBUTES])
    return current_df.select(company_pk(), "ticker", *ATTRIBUTES)


def fact_stock_prices(staging_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Return each staged bar's close price and company key. The key is null for an unmatched or null ticker."""
    joined_df = lookup(
        staging_df, dimension_df.select("ticker", "company_pk"), "ticker"
    )
    return joined_df.select(
        "transaction_id", "company_pk", "ticker", "close_price", "trade_timestamp"
    )


def with_company(
    fact_df: DataFrame, dimension_df: DataFrame, *attributes: str
) -> DataFrame:
    """Enrich fact rows with the given company attributes."""
    joined_df = lookup(
        fact_df, dimension_df.select("company_pk", *attributes), "company_pk"
    )
    return joined_df.select(*fact_df.columns, *attributes)


def build_quality_report(dimension_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Run ``MART_CHECKS`` and return the results."""
    return run_checks(MART_CHECKS, {DIMENSION: dimension_df, FACT: fact_df}).drop(
        "rows_checked"
    )


def prices_with_company_as_of(
    staging_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Join each bar to the latest company snapshot ingested as of its trade time, interpreted as UTC."""
    bars_df = staging_df.select(
        "transaction_id", "ticker", "trade_timestamp", "close_price"
    )
    versions_df = get_latest_snapshots_per_load(snapshots_df).select(
        "ticker",
        col("ingestion_time").alias("snapshot_time"),
        "company_name",
        "sector",
        "market_cap",
    )
    return join_as_of(
        bars_df,
        versions_df,
        "ticker",
        utc_instant(col("trade_timestamp")),
        col("snapshot_time"),
    )
