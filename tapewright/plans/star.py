"""Publish and validate the star schema."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, struct, when

from tapewright.ingest.company_docs import ingest_companies
from tapewright.lake import Lake
from tapewright.models import companies, marts
from tapewright.operators.checks import (
    Check,
    failing_rows,
    run_checks,
    get_referenced_tables,
)
from tapewright.operators.sizing import fits_broadcast
from tapewright.plans.staging import company_staging, price_staging
from tapewright.sources.days import Days, collect_distinct_days
from tapewright.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckOutcome:
    """Results of one run of the mart data quality checks."""

    rows: list[Row]

    @property
    def passed(self) -> bool:
        return all(row.passed for row in self.rows)


def publish_dimension(lake: Lake) -> None:
    """Rebuild the dimension from company staging."""
    lake.company_staging.recover()
    lake.dimension.replace(marts.dim_company(lake.company_staging.read()))


def publish_fact(lake: Lake, days: Days | None = None) -> None:
    """Rebuild the fact table, or the given day partitions, from price staging and the dimension.

    If the company keys are small enough to broadcast, the bars stay partitioned by day and are never shuffled.
    """
    _recover_fact_inputs(lake)
    fact = lake.fact
    company_keys = lake.dimension.read().select("ticker", "company_pk")
    if fits_broadcast(company_keys):
        fact = replace(fact, rebalanced=False)
        company_keys = broadcast(company_keys)
    fact.overwrite(
        marts.fact_stock_prices(lake.price_staging.read(days), company_keys), days
    )


def publish_company_history(lake: Lake) -> None:
    """Rebuild the SCD Type 2 dimension from the raw company log."""
    lake.company_history.replace(
        companies.company_history(companies.parse_companies(lake.raw_companies.read()))
    )


def build_fact_inputs(
    lake: Lake, full: bool = False, before: datetime | None = None
) -> None:
    """Refresh price staging while the smaller company staging refresh and dimension rebuild run concurrently."""

    @inheritable_thread_target(lake.spark)
    def build_company_tables() -> None:
        company_staging(lake).refresh(full, before)
        publish_dimension(lake)

    with ThreadPoolExecutor(max_workers=1) as pool:
        company_future = pool.submit(build_company_tables)
        price_staging(lake).refresh(full, before)
        company_future.result()


def build_star_schema(
    lake: Lake, full: bool = False, before: datetime | None = None
) -> None:
    """Run ``build_fact_inputs``, then rebuild the fact table."""
    build_fact_inputs(lake, full, before)
    publish_fact(lake)


def check_star_schema(
    lake: Lake, checks: Sequence[Check] = marts.MART_CHECKS
) -> CheckOutcome:
    """Run data quality checks on the published tables. Failures are reported but do not trigger a rollback."""
    outcome = CheckOutcome(
        run_checks(checks, _read_checked_tables(lake, checks))
        .drop("rows_checked")
        .collect()
    )
    for row in outcome.rows:
        if not row.passed:
            logger.warning(
                "%s.%s fails %s %d times",
                row.table_name,
                row.column_name,
                row.check_name,
                row.failures,
            )
    return outcome


def quarantine_failing_fact_rows(
    lake: Lake, checks: Sequence[Check] = marts.MART_CHECKS
) -> None:
    """Copy the fact rows that fail a check to the quarantine table for investigation."""
    lake.failing_fact_rows.overwrite(
        failing_rows(checks, _read_checked_tables(lake, checks), marts.FACT)
    )


def refresh_star_schema(
    lake: Lake, docs: DataFrame, tickers: DataFrame | Sequence[str], now: datetime
) -> CheckOutcome:
    """Run the daily job: ingest company documents, build and validate the star schema. Retry with the same ``now``."""
    ingest_companies(
        docs, tickers, lake.company_stage, lake.raw_companies, lake.failed_fetches, now
    )
    build_star_schema(lake)
    return check_star_schema(lake)


def refresh_fact(lake: Lake) -> DataFrame:
    """Overwrite only the fact partitions that differ from a full rebuild. Return the inserted and updated rows.

    Unlike a high-water mark, comparing content also detects staging repairs and late-arriving dimension rows.
    Each day partition is written once, without a temporary copy, because a rerun repairs any partial write.
    """
    _recover_fact_inputs(lake)
    expected = marts.fact_stock_prices(lake.price_staging.read(), lake.dimension.read())
    new_df, old_df = (
        df.select(
            "transaction_id",
            struct(*expected.drop("transaction_id").columns).alias(name),
        )
        for name, df in (("new", expected), ("old", lake.fact.read()))
    )
    differences = materialize(
        new_df.join(old_df, "transaction_id", "full").filter("new IS DISTINCT FROM old")
    )
    if days := collect_distinct_days(
        differences, coalesce("new", "old").trade_timestamp.cast("date")
    ):
        publish_fact(lake, days)
    is_inserted = col("old").isNull()
    is_changed = struct("close_price", "company_pk") != struct(
        "old.close_price", "old.company_pk"
    )
    changes = (
        differences.dropna(subset="new")
        .select("transaction_id", "new.*", "old")
        .filter(is_inserted | is_changed)
    )
    return changes.withColumn(
        "merge_action", when(is_inserted, "inserted").otherwise("updated")
    )


def _read_checked_tables(lake: Lake, checks: Sequence[Check]) -> dict[str, DataFrame]:
    tables = lake.tables()
    if unknown := get_referenced_tables(checks) - tables.keys():
        raise ValueError(
            f"There is no table {min(unknown)}. The lake has {', '.join(tables)}."
        )
    return {name: tables[name].published() for name in get_referenced_tables(checks)}


def _recover_fact_inputs(lake: Lake) -> None:
    lake.price_staging.recover()
    lake.dimension.recover()
