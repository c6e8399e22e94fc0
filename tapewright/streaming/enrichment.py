"""Enrich live ticks with company attributes and the change from the previous close."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from tapewright.analytics.daily import compute_daily_closes
from tapewright.ingest.messages import parse_valid_ticks
from tapewright.lake import Lake
from tapewright.models.prices import trade_date
from tapewright.operators.joins import lookup
from tapewright.sources.live import Batch
from tapewright.sources.logs import AppendLog
from tapewright.sources.scratch import materialize
from tapewright.streaming.runner import start_foreach_batch


class Lookups(NamedTuple):
    """Lookup tables for tick enrichment: the company dimension and the output of ``build_previous_closes``."""

    dimension: DataFrame
    closes: DataFrame


def build_previous_closes(price_staging: DataFrame) -> DataFrame:
    """Return each daily close as a ``previous_close``, valid for ``closed_on < date <= stands_until``."""
    next_date = lead("trade_date").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    return compute_daily_closes(price_staging).select(
        "ticker",
        col("trade_date").alias("closed_on"),
        coalesce(next_date, lit(date.max)).alias("stands_until"),
        col("close_price").alias("previous_close"),
    )


def materialize_lookups(dimension: DataFrame, price_staging: DataFrame) -> Lookups:
    """Snapshot the lookup tables so that a build can replace their source tables while the stream runs."""
    closes = build_previous_closes(price_staging).sortWithinPartitions("stands_until")
    return Lookups(materialize(dimension), materialize(closes))


def enriched_ticks(lake: Lake) -> AppendLog:
    """Return the log of all ticks, including resends, with the columns added by ``enrich_ticks``."""
    schema = (
        "message_offset bigint, ticker string, trade_timestamp timestamp_ntz, close_price double, company_pk string, "
        "company_name string, sector string, previous_close double, change_ratio double"
    )
    return AppendLog(lake.live / "enriched_ticks", schema, trade_date())


def enrich_ticks(
    ticks: DataFrame, dimension: DataFrame, closes: DataFrame
) -> DataFrame:
    """Add company attributes, the previous close as of the trade date and the change ratio to each tick."""
    with_company = lookup(
        ticks,
        dimension.select("ticker", "company_pk", "company_name", "sector"),
        "ticker",
    )
    in_valid_range = (col("closed_on") < trade_date()) & (
        trade_date() <= col("stands_until")
    )
    same_ticker = col("ticker") == col("closed_ticker")
    joined = with_company.join(
        closes.withColumnRenamed("ticker", "closed_ticker"),
        same_ticker & in_valid_range,
        "left",
    )
    change_ratio = when(
        col("close_price") > 0, col("close_price") / col("previous_close") - 1
    )
    return joined.select(
        *with_company.columns, "previous_close", change_ratio.alias("change_ratio")
    )


def stream_enriched_ticks(
    messages: DataFrame, lake: Lake, lookups: Lookups, interval: str | None = None
) -> StreamingQuery:
    """Append the output of ``enrich_ticks`` to ``enriched_ticks``. Restart the stream to refresh the lookups."""
    table = enriched_ticks(lake)

    def process_batch(ticks: DataFrame, batch: Batch) -> None:
        min_date, max_date = ticks.agg(F.min(trade_date()), F.max(trade_date())).first()
        closes = lookups.closes.filter(
            (col("closed_on") < max_date) & (col("stands_until") >= min_date)
        )
        table.append(enrich_ticks(ticks, lookups.dimension, closes), batch.load)

    quotes = parse_valid_ticks(messages).select(
        "message_offset", "ticker", "trade_timestamp", "close_price"
    )
    return start_foreach_batch(
        quotes, process_batch, lake.checkpoint("enriched_ticks"), interval
    )
