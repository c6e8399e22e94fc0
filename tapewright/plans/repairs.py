"""Repair and maintenance jobs for price staging and the raw logs."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tapewright.functions.documents import has_key, extract_json_text, may_contain_words
from tapewright.ingest.staged_files import is_company_envelope
from tapewright.lake import Lake
from tapewright.models import prices
from tapewright.operators.joins import lookup, filter_by_tickers
from tapewright.plans.merging import merge_into
from tapewright.plans.staging import price_staging
from tapewright.session import short_scan_tasks
from tapewright.sources.datasets import COMPANY_LOG, PRICE_LOG
from tapewright.sources.logs import RawLog
from tapewright.sources.scratch import materialize

logger = logging.getLogger(__name__)


class Compaction(NamedTuple):
    """Row counts from a compaction run."""

    rows_read: int
    rows_kept: int
    rows_removed: int


def restate_trade_dates(lake: Lake, start_date: date, end_date: date) -> None:
    """Rebuild only the trade dates ``start_date`` through ``end_date`` of price staging from the full log.

    The high-water mark does not advance, so the next refresh still picks up pending rows for other dates.
    """
    if end_date < start_date:
        raise ValueError(
            f"The last date, {end_date}, lies before the first, {start_date}"
        )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    # A tick can be loaded at any time, so scan the full log but parse only the records that mention a target date.
    candidates = lake.raw_prices.read().filter(
        may_contain_words(col("record_content"), *map(str, days))
    )
    ticks = prices.parse_ticks(candidates).filter(
        prices.trade_date().between(start_date, end_date)
    )
    price_staging(lake).hold_mark()
    lake.price_staging.replace(prices.get_latest_ticks(ticks), days)


def recover_skipped_ticks(lake: Lake, since: datetime | None = None) -> DataFrame:
    """Merge late-arriving ticks that incremental runs skipped into staging, and return the rows written.

    An incremental refresh never reads a row that arrives with an ingestion time at or before the high-water mark.
    This job reprocesses the rows ingested after ``since``. Unlike a full refresh, it rewrites only the day
    partitions that change and preserves the bars backfilled from the provider.
    """
    # Starting after the high-water mark would advance it past rows that are still pending a refresh.
    watermark = price_staging(lake).mark() if since else None
    start = min(since, watermark) if watermark else None
    ticks = prices.parse_ticks(lake.raw_prices.between(start, None)).select(
        *prices.TICK_COLUMNS
    )
    is_changed = struct(*prices.STAGING_COLUMNS) != col("old")
    should_update = is_changed & (col("ingestion_time") >= col("old.ingestion_time"))
    table = lake.price_staging
    table.recover()
    # On a full scan nearly every bar is already in staging, so those are dropped right after ranking. With a
    # start time this is left to the merge, which reads only the affected day partitions.
    existing = None if start else table.read()
    with short_scan_tasks(lake.spark):
        candidates = materialize(
            prices.get_latest_ticks(ticks, unless_in=existing).select(
                *prices.STAGING_COLUMNS
            )
        )
    return merge_into(table, candidates, should_update, sparse=True)


def backfill_provider_bars(
    lake: Lake, minute_bars: DataFrame, tickers: DataFrame | Sequence[str]
) -> DataFrame:
    """Backfill staging bars that are missing or have no close price from the provider. Return the rows written."""
    candidates = prices.provider_bars_as_staging(
        filter_by_tickers(minute_bars, tickers)
    )
    table = lake.price_staging
    table.recover()
    # Derive the day partitions from the unfiltered bars so that the ticker join runs only once.
    existing = table.read(table.days_of(prices.provider_bars_as_staging(minute_bars)))
    # A bar with a close price is never replaced, so the merge only needs to shuffle its key.
    is_empty = col("close_price") == 0
    values = {
        name: when(is_empty, col(name))
        for name in existing.columns
        if name not in table.key
    }
    return merge_into(
        table,
        candidates,
        update_if=col("old.close_price") == 0,
        stored=existing.withColumns(values),
    )


def compact_ticks(raw_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Deduplicate the raw rows and drop ticks ingested before ``cutoff`` that a later load supersedes.

    The result produces the same staging table as the full log. Invalid rows are retained.
    """
    time = col("ingestion_time")
    last_load = col("last_load")
    bar_key = when(col("reason").isNull(), struct(*prices.bar_key_columns()))
    ticks = prices.screen_ticks(raw_df).select(
        "record_content", time, bar_key.alias("bar")
    )
    last_loads = ticks.groupBy("bar").agg(F.max(time).alias("last_load"))
    compacted = lookup(ticks.filter(time < cutoff), last_loads, "bar").filter(
        last_load.isNull() | (time == last_load)
    )
    recent = raw_df.filter(time >= cutoff)
    return (
        compacted.select("record_content", time)
        .union(recent.select("record_content", time))
        .distinct()
    )


def compact_raw_ticks(
    raw_df: DataFrame, target: RawLog, cutoff: datetime
) -> Compaction:
    """Write the output of ``compact_ticks`` to a new log, leaving the source unchanged."""
    _require_new(target)
    replace(target, rebalanced=True).append(compact_ticks(raw_df, cutoff), "compacted")
    rows_read = raw_df.count()
    rows_kept = target.read().count()
    report = Compaction(rows_read, rows_kept, rows_read - rows_kept)
    logger.info("%s", report)
    return report


def reroute_misloaded_records(
    price_log: DataFrame, company_log: DataFrame, target: Lake
) -> DataFrame:
    """Write both logs to a new lake, routing each document to its own feed's log. Return the rerouted rows."""
    # A run interrupted between the two writes has already completed the price log.
    _require_new(target.raw_prices, but_for="rerouted")
    _require_new(target.raw_companies)
    document = col("record_content")
    is_envelope = is_company_envelope(document)
    is_tick = (
        has_key(document, "event_time") | has_key(document, "Close")
    ) & ~is_envelope
    rerouted = materialize(
        _select_rerouted_rows(
            price_log.filter(is_envelope), PRICE_LOG, COMPANY_LOG
        ).unionByName(
            _select_rerouted_rows(company_log.filter(is_tick), COMPANY_LOG, PRICE_LOG)
        )
    )
    for name, log, retained in (
        (PRICE_LOG, target.raw_prices, price_log.filter(~is_envelope)),
        (COMPANY_LOG, target.raw_companies, company_log.filter(~is_tick)),
    ):
        if not log.has("rerouted"):
            incoming = rerouted.filter(col("belongs_in") == name)
            log.append(
                retained.unionByName(incoming, allowMissingColumns=True), "rerouted"
            )
    return rerouted


def compact_lake(lake: Lake, cutoff: datetime) -> Compaction:
    """Run ``compact_raw_ticks`` on the lake's price log and replace the log with the result."""
    with lake.rewriting_logs() as target:
        return compact_raw_ticks(lake.raw_prices.read(), target.raw_prices, cutoff)


def reroute_lake(lake: Lake) -> DataFrame:
    """Run ``reroute_misloaded_records`` on the lake's logs and replace them with the corrected logs."""
    with lake.rewriting_logs() as target:
        return reroute_misloaded_records(
            lake.raw_prices.read(), lake.raw_companies.read(), target
        )


def _require_new(target: RawLog, but_for: str | None = None) -> None:
    """Raise if the target has loads other than ``but_for``, so a copy never mixes with its source or other data."""
    if set(target.loads()) - {but_for}:
        raise ValueError(f"{target.folder.path} already holds loads")


def _select_rerouted_rows(
    raw_df: DataFrame, source_log: str, target_log: str
) -> DataFrame:
    return raw_df.select(
        lit(source_log).alias("found_in"),
        lit(target_log).alias("belongs_in"),
        extract_json_text("record_content", "ticker").alias("ticker"),
        "record_content",
        "ingestion_time",
    )
