"""Streaming upserts that maintain the latest version of each bar, the candles and the company dimension.

Stored rows keep all of their version-ordering columns, so neither arrival order nor a replayed
batch changes the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tapewright.analytics.candles import build_candle_aggregates, filter_complete_bars
from tapewright.functions.times import MINUTE, floor_timestamp_ntz, utc_instant
from tapewright.ingest.messages import parse_valid_ticks, parse_and_validate_feed
from tapewright.lake import COMPANY_SCHEMA, PRICE_STAGING_SCHEMA, Lake
from tapewright.models import companies, marts, prices
from tapewright.operators.rows import latest_per_key, split_bad_records
from tapewright.sources.live import Batch, LiveTable
from tapewright.streaming.runner import start_foreach_batch

CANDLE_WIDTH = 5 * MINUTE

_CANDLE_KEY = ["ticker", "window_start"]


def live_prices(lake: Lake, name: str = "prices") -> LiveTable:
    """Return the live price staging table, which includes ``processing_time`` as a tiebreaker."""
    schema = f"{PRICE_STAGING_SCHEMA}, processing_time timestamp_ntz"
    event_time = utc_instant(col("trade_timestamp"))
    return LiveTable(
        lake.live / name, schema, ["transaction_id"], prices.VERSION_ORDER, event_time
    )


def live_candles(lake: Lake) -> LiveTable:
    """Return the live candle table: one row per ticker and five-minute window with a fully priced bar."""
    schema = (
        "ticker string, window_start timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, bar_count bigint, built_at timestamp"
    )
    return LiveTable(
        lake.live / "candles",
        schema,
        _CANDLE_KEY,
        ["built_at"],
        utc_instant(col("window_start")),
    )


def live_dimension(lake: Lake) -> LiveTable:
    """Return the live company dimension, including the two timestamps that order a ticker's snapshots."""
    schema = f"company_pk string, {COMPANY_SCHEMA}, ingestion_time timestamp, extracted_at timestamp"
    return LiveTable(
        lake.live / "dim_company", schema, ["ticker"], companies.SNAPSHOT_ORDER
    )


def stream_latest_prices(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert bars into ``live_prices``. A resent bar replaces the earlier one, and late bars are always accepted."""
    table = live_prices(lake)
    quarantine = lake.rejected_messages("live_prices")

    def process_batch(validated: DataFrame, batch: Batch) -> None:
        accepted, rejected = split_bad_records(validated)
        quarantine.append(rejected, batch.load)
        table.before(batch).upsert(accepted)

    keyed = parse_and_validate_feed(messages).select("*", prices.transaction_id())
    return start_foreach_batch(
        keyed, process_batch, lake.checkpoint("prices"), interval
    )


def stream_candles(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_candles``, recomputing a candle when one of its bars is revised or arrives late.

    A high or low cannot be retracted from an aggregate, so the bars are also stored and each batch rebuilds
    the affected candles from them.
    """
    bars = live_prices(lake, "candle_bars")
    candles = live_candles(lake)
    window_start = floor_timestamp_ntz(col("trade_timestamp"), CANDLE_WIDTH).alias(
        "window_start"
    )

    def process_batch(ticks: DataFrame, batch: Batch) -> None:
        state_table = bars.before(batch)
        affected_keys = ticks.select("ticker", window_start).distinct()
        existing = state_table.near(
            affected_keys,
            ["ticker"],
            candles.time,
            CANDLE_WIDTH - CANDLE_WIDTH.resolution,
        )
        latest = latest_per_key(
            existing.unionByName(ticks.select(existing.columns)), bars.key, bars.version
        )
        rebuilt = (
            filter_complete_bars(latest)
            .groupBy("ticker", window_start)
            .agg(*build_candle_aggregates("trade_timestamp"))
        )
        metadata_columns = {
            "built_at": current_timestamp(),
            "is_deleted": col("bar_count").isNull(),
        }
        candles.before(batch).upsert(
            affected_keys.join(rebuilt, _CANDLE_KEY, "left").withColumns(
                metadata_columns
            )
        )
        state_table.upsert(ticks)

    keyed = parse_valid_ticks(messages).select("*", prices.transaction_id())
    return start_foreach_batch(
        keyed, process_batch, lake.checkpoint("candles"), interval
    )


def stream_company_dimension(
    raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of raw company rows and upsert them into ``live_dimension``."""
    table = live_dimension(lake)

    def process_batch(snapshots: DataFrame, batch: Batch) -> None:
        table.before(batch).upsert(snapshots)

    keyed = companies.parse_companies(raw).select("*", marts.company_pk())
    return start_foreach_batch(
        keyed, process_batch, lake.checkpoint("dim_company"), interval
    )
