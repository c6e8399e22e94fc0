"""Named queries that run the batch jobs on a data directory in a temporary lake and return their output.

For jobs that modify an existing table, that table is first seeded from the raw rows ingested before ``stored_until``.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewright.ingest.queries import COMPANY_LOAD_TIME
from tapewright.ingest.staged_files import load_staged_lines
from tapewright.lake import create_temp_lake
from tapewright.models import marts
from tapewright.plans import repairs, star
from tapewright.plans.merging import with_merge_action
from tapewright.plans.staging import company_staging, price_staging
from tapewright.sources import datasets


def parse_ticks(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse raw ticks into typed columns. Rows with an invalid timestamp are quarantined, or fail a strict run."""
    return price_staging(create_temp_lake(spark, data_dir)).flatten(strict)


def parse_companies(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse envelopes into typed columns. Rows with an invalid market cap are quarantined, or fail a strict run."""
    return company_staging(create_temp_lake(spark, data_dir)).flatten(strict)


def stg_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild price staging: typed, keyed bars, deduplicated to the latest version of each."""
    lake = create_temp_lake(spark, data_dir)
    price_staging(lake).refresh(full=True)
    return lake.price_staging.read()


def stg_company_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild company staging: the latest typed snapshot of each ticker."""
    lake = create_temp_lake(spark, data_dir)
    company_staging(lake).refresh(full=True)
    return lake.company_staging.read()


def stg_stock_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price staging, load the staged files, and upsert the ticks after the high-water mark."""
    lake = create_temp_lake(spark, data_dir)
    price_staging(lake).refresh()
    load_staged_lines(datasets.staged_lines(spark, data_dir), lake)
    return with_merge_action(
        lake.price_staging, price_staging(lake).refresh_with_changes()
    )


def stg_company_info_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build company staging, load the staged files, and upsert the snapshots after the high-water mark."""
    lake = create_temp_lake(spark, data_dir)
    company_staging(lake).refresh()
    load_staged_lines(datasets.staged_lines(spark, data_dir), lake)
    return with_merge_action(
        lake.company_staging, company_staging(lake).refresh_with_changes()
    )


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the company dimension."""
    lake = create_temp_lake(spark, data_dir)
    company_staging(lake).refresh()
    star.publish_dimension(lake)
    return lake.dimension.read()


def fact_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price fact table: the latest close of every bar, with its company key."""
    lake = create_temp_lake(spark, data_dir)
    star.build_star_schema(lake)
    return lake.fact.read()


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 company dimension, with a validity period for each version."""
    lake = create_temp_lake(spark, data_dir)
    star.publish_company_history(lake)
    return lake.company_history.read()


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and run its data quality checks."""
    lake = create_temp_lake(spark, data_dir)
    star.build_star_schema(lake)
    return marts.build_quality_report(lake.dimension.read(), lake.fact.read())


def failing_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and quarantine invalid fact rows, each with the data quality check it failed."""
    lake = create_temp_lake(spark, data_dir)
    star.build_star_schema(lake)
    star.quarantine_failing_fact_rows(lake)
    return lake.failing_fact_rows.read()


def daily_star_refresh(
    spark: SparkSession,
    data_dir: str,
    stored_until: datetime = datetime(2026, 2, 19, tzinfo=UTC),
    now: datetime = COMPANY_LOAD_TIME,
) -> DataFrame:
    """Run the daily refresh on existing staging tables and return the fact table with company attributes."""
    lake = create_temp_lake(spark, data_dir)
    company_staging(lake).refresh(before=stored_until)
    price_staging(lake).refresh(before=stored_until)
    docs = datasets.company_docs(spark, data_dir)
    tickers = datasets.tracked_symbols(spark, data_dir)
    star.refresh_star_schema(lake, docs, tickers, now)
    return marts.with_company(
        lake.fact.read(), lake.dimension.read(), "company_name", "sector", "market_cap"
    )


def fact_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    stored_until: datetime = datetime(2026, 2, 17, 14, 31, tzinfo=UTC),
) -> DataFrame:
    """Refresh an existing fact table and return the inserted and updated rows with their previous values."""
    lake = create_temp_lake(spark, data_dir)
    star.build_star_schema(lake, before=stored_until)
    star.build_fact_inputs(lake)
    old_values = {
        "old_close_price": col("old.close_price"),
        "old_company_pk": col("old.company_pk"),
    }
    return star.refresh_fact(lake).withColumns(old_values).drop("old")


def restate_trade_dates(
    spark: SparkSession,
    data_dir: str,
    stored_until: datetime = datetime(2026, 2, 11, 14, 31, tzinfo=UTC),
    first: date = date(2026, 2, 10),
    last: date = date(2026, 2, 12),
) -> DataFrame:
    """Rebuild a range of trade dates in existing price staging, leaving other dates unchanged."""
    lake = create_temp_lake(spark, data_dir)
    price_staging(lake).refresh(before=stored_until)
    repairs.restate_trade_dates(lake, first, last)
    return lake.price_staging.read()


def recover_skipped_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """After an incremental run, merge late-arriving ticks from files staged at or before its high-water mark."""
    lake = create_temp_lake(spark, data_dir)
    price_staging(lake).refresh()
    load_staged_lines(datasets.staged_lines(spark, data_dir), lake)
    price_staging(lake).refresh()
    return (
        repairs.recover_skipped_ticks(lake)
        .withColumn("old_close_price", col("old.close_price"))
        .drop("old")
    )


def backfill_provider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bars that are missing or empty in the live feed from the provider's history."""
    lake = create_temp_lake(spark, data_dir)
    price_staging(lake).refresh()
    bars = datasets.minute_bars(spark, data_dir)
    tickers = datasets.tracked_symbols(spark, data_dir)
    return with_merge_action(
        lake.price_staging, repairs.backfill_provider_bars(lake, bars, tickers)
    )


def compact_raw_ticks(
    spark: SparkSession,
    data_dir: str,
    before: datetime = datetime(2026, 2, 16, tzinfo=UTC),
) -> DataFrame:
    """Write a compacted price log that omits old superseded ticks but produces the same staging table."""
    target = create_temp_lake(spark).raw_prices
    repairs.compact_raw_ticks(datasets.price_log(spark, data_dir), target, before)
    return target.read().select("record_content", "ingestion_time")


def reroute_misloaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move documents loaded into the wrong feed's log to the correct log."""
    price_log = datasets.price_log(spark, data_dir)
    company_log = datasets.company_log(spark, data_dir)
    return repairs.reroute_misloaded_records(
        price_log, company_log, create_temp_lake(spark)
    )
