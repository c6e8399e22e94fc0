"""Change detection jobs that compare each tick with earlier ticks in ``message_offset`` order.

All messages for a ticker must therefore be in one topic partition, and a job fails if it detects otherwise.
The last tick saved in state is prepended to each micro-batch, and the batch is split into offset blocks, so that
even a single hot key (bar or ticker) is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, raise_error, struct
from pyspark.sql.streaming import StreamingQuery

from tapewright.functions.times import utc_instant
from tapewright.ingest.messages import parse_valid_ticks
from tapewright.lake import MEASURES_SCHEMA, Lake
from tapewright.models.prices import MEASURES, filter_priced_bars, trade_date
from tapewright.operators.series import (
    Series,
    max_aggregate,
    number_runs,
    with_running_aggregates,
)
from tapewright.sources.live import Batch, LiveTable
from tapewright.sources.logs import AppendLog
from tapewright.sources.scratch import cached
from tapewright.sources.topics import PARTITION_COLUMN, get_partition_columns
from tapewright.streaming.runner import start_foreach_batch

OFFSETS_PER_BLOCK = 1_000_000
JUMP_THRESHOLD = 0.01

_TICK_SCHEMA = "message_offset bigint, ticker string, trade_timestamp timestamp_ntz"
# The maximum by these columns is a ticker's latest non-stale tick.
_RECENCY_ORDER = ("trade_timestamp", "message_offset")


def tick_changes(lake: Lake) -> AppendLog:
    """Return the log of ticks that changed their bar, with a per-bar revision number."""
    return AppendLog(
        lake.live / "tick_changes",
        f"{_TICK_SCHEMA}, {MEASURES_SCHEMA}, revision int",
        trade_date(),
    )


def price_alerts(lake: Lake) -> AppendLog:
    """Return the log of price jump alerts, each with its previous close."""
    schema = f"{_TICK_SCHEMA}, close_price double, previous_close double, change_ratio double"
    return AppendLog(lake.live / "price_alerts", schema, trade_date(), rebalanced=True)


def deduplicate_resends(ticks: DataFrame, last_changes: DataFrame) -> DataFrame:
    """Return the ticks that change their bar's measures, continuing ``revision`` from the bar's last change."""
    # A struct key is null-safe, so bars with a null ticker or timestamp need no special handling.
    bar_key = struct("ticker", "trade_timestamp").alias("bar")
    timeline = ticks.unionByName(last_changes, allowMissingColumns=True).select(
        "*", bar_key, _offset_block()
    )
    runs = number_runs(
        timeline,
        Series(["bar"], "block", "message_offset"),
        MEASURES,
        coalesce("revision", lit(1)),
    )
    changes = runs.filter(col("starts_run") & col("revision").isNull())
    return changes.select(*ticks.columns, col("run_no").cast("int").alias("revision"))


def stream_drop_resends(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated ticks to ``tick_changes``, keeping each bar's last change as state."""
    change_log = tick_changes(lake)
    bar_key = ["ticker", "trade_timestamp"]
    schema = f"{change_log.schema}, {PARTITION_COLUMN} int"
    event_time = utc_instant(col("trade_timestamp"))
    last_changes = LiveTable(
        lake.live / "last_changes", schema, bar_key, ["revision"], event_time
    )

    def process_batch(ticks: DataFrame, batch: Batch) -> None:
        state_table = last_changes.before(batch)
        previous_ticks = state_table.near(ticks, bar_key)
        _require_one_partition(ticks, previous_ticks)
        with cached(deduplicate_resends(ticks, previous_ticks)) as new_changes:
            change_log.append(new_changes, batch.load)
            state_table.upsert(new_changes)

    measures = parse_valid_ticks(messages).select(*_tick_columns(messages), *MEASURES)
    return start_foreach_batch(
        measures, process_batch, lake.checkpoint("tick_changes"), interval
    )


def detect_price_jumps(
    ticks: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return the priced ticks whose close moved by more than ``threshold`` relative to the ticker's previous tick.

    A tick for an older bar than one already seen is stale: it neither triggers an alert nor serves as a baseline.
    """
    series = Series(["ticker"], "block", "message_offset")
    latest_tick = max_aggregate(struct(*_RECENCY_ORDER, "close_price"))
    with_previous = with_running_aggregates(
        ticks.select("*", _offset_block()),
        series,
        series.earlier_rows,
        previous=latest_tick,
    )
    close = col("close_price")
    previous_close = col("previous.close_price")
    is_in_order = col("trade_timestamp") >= col("previous.trade_timestamp")
    exceeds_threshold = (close > previous_close * (1 + threshold)) | (
        close < previous_close * (1 - threshold)
    )
    return with_previous.filter(is_in_order & exceeds_threshold).select(
        *ticks.columns,
        previous_close.alias("previous_close"),
        (close / previous_close - 1).alias("change_ratio"),
    )


def stream_price_jump_alerts(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append the output of ``detect_price_jumps`` to ``price_alerts``, keeping one tick per ticker as state."""
    alerts = price_alerts(lake)
    schema = f"{_TICK_SCHEMA}, close_price double, {PARTITION_COLUMN} int"
    last_ticks = LiveTable(lake.live / "last_ticks", schema, ["ticker"], _RECENCY_ORDER)

    def process_batch(ticks: DataFrame, batch: Batch) -> None:
        state_table = last_ticks.before(batch)
        previous_ticks = state_table.near(ticks, ["ticker"])
        _require_one_partition(ticks, previous_ticks)
        alerts.append(
            detect_price_jumps(
                previous_ticks.unionByName(ticks, allowMissingColumns=True)
            ),
            batch.load,
        )
        state_table.upsert(ticks)

    closes = filter_priced_bars(parse_valid_ticks(messages)).select(
        *_tick_columns(messages), "close_price"
    )
    return start_foreach_batch(
        closes, process_batch, lake.checkpoint("price_alerts"), interval
    )


def _tick_columns(messages: DataFrame) -> list[str]:
    return [
        "message_offset",
        *get_partition_columns(messages),
        "ticker",
        "trade_timestamp",
    ]


def _require_one_partition(ticks: DataFrame, previous_ticks: DataFrame) -> None:
    if get_partition_columns(ticks):
        by_ticker = (
            ticks.unionByName(previous_ticks, allowMissingColumns=True)
            .dropna(subset="ticker")
            .groupBy("ticker")
        )
        split_flags = by_ticker.agg(
            (F.min(PARTITION_COLUMN) < F.max(PARTITION_COLUMN)).alias("is_split")
        )
        if violation := split_flags.filter("is_split").first():
            raise ValueError(
                f"Messages of {violation.ticker!r} lie in several partitions. Key the topic by ticker."
            )


def _offset_block() -> Column:
    offset = coalesce(
        "message_offset",
        raise_error(lit("This job needs a feed whose messages have offsets")),
    )
    return floor(offset / OFFSETS_PER_BLOCK).alias("block")
