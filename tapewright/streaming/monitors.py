"""Streaming monitors for the tick feed: topic health, activity sessions, and messages missing from the raw log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tapewright.functions.documents import is_json_object, extract_json_fields
from tapewright.functions.numbers import safe_double
from tapewright.functions.times import (
    MINUTE,
    datetime_from_micros,
    floor_timestamp,
    to_micros,
)
from tapewright.ingest.messages import (
    MESSAGE_ID_COLUMNS,
    parse_valid_ticks,
    get_raw_message_ids,
    get_topic_message_ids,
)
from tapewright.lake import Lake
from tapewright.operators.joins import lookup, bloom_semi_join
from tapewright.sources.live import Batch, LiveTable
from tapewright.sources.scratch import cached
from tapewright.streaming.runner import start_foreach_batch

HEALTH_WINDOW = "10 minutes"
HEALTH_SLIDE = "5 minutes"
SESSION_GAP = 5 * MINUTE
LANDING_DEADLINE = 10 * MINUTE

_SEND_SCHEMA = "ticker string, event_time string, processing_time string"


def topic_health(lake: Lake) -> LiveTable:
    """Return the table of feed metrics per sliding window. Each message falls in two windows."""
    schema = "window_start timestamp, messages bigint, payload_bytes bigint, rejected bigint, unpriced bigint"
    return LiveTable(
        lake.live / "topic_health",
        schema,
        ["window_start"],
        ["messages"],
        col("window_start"),
    )


def feed_sessions(lake: Lake) -> LiveTable:
    """Return the table of activity sessions per ticker."""
    schema = "ticker string, session_start timestamp, session_end timestamp, ticks bigint, priced_ticks bigint"
    return LiveTable(
        lake.live / "feed_sessions",
        schema,
        ["ticker", "session_start"],
        ["ticks"],
        col("session_end"),
    )


def unlanded_messages(lake: Lake) -> LiveTable:
    """Return the table of messages with no matching raw row yet. Those older than ``LANDING_DEADLINE`` are overdue."""
    schema = f"message_offset bigint, sent_at timestamp, {_SEND_SCHEMA}"
    key_columns = ["message_offset", "sent_at", *MESSAGE_ID_COLUMNS]
    return LiveTable(
        lake.live / "unlanded_messages", schema, key_columns, [], col("sent_at")
    )


def stream_topic_health(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert feed volume and invalid message counts per sliding window into ``topic_health``."""
    flagged_df = messages.select(
        "sent_at",
        zeroifnull(octet_length("payload")).alias("size"),
        is_json_object(col("payload")).alias("is_accepted"),
        extract_json_fields("payload", "Close"),
    )
    table = topic_health(lake)
    window_start = window("sent_at", HEALTH_WINDOW, HEALTH_SLIDE)["start"]
    metrics = {
        "messages": count("*"),
        "payload_bytes": F.sum("size"),
        "rejected": count_if(~col("is_accepted")),
        "unpriced": count_if(col("is_accepted") & (safe_double(col("Close")) <= 0)),
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        snapshot = table.before(batch)
        by_window = batch_df.groupBy(window_start.alias("window_start"))
        with cached(
            by_window.agg(*(metric.alias(name) for name, metric in metrics.items()))
        ) as increments_df:
            combined_df = (
                snapshot.near(increments_df, [])
                .join(increments_df, "window_start", "left_semi")
                .unionByName(increments_df)
            )
            snapshot.upsert(
                combined_df.groupBy("window_start").agg(
                    *(F.sum(name).alias(name) for name in metrics)
                )
            )

    return start_foreach_batch(
        flagged_df, process_batch, lake.checkpoint("topic_health"), interval
    )


def build_partial_sessions(
    ticks_df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate ticks by ticker and ``gap``-sized time bucket, since ticks in one bucket always share a session.

    With a five-minute gap, this caps each ticker at 288 partial sessions per day regardless of volume.
    """
    return ticks_df.groupBy(
        "ticker", floor_timestamp("sent_at", gap).alias("slot")
    ).agg(
        F.min("sent_at").alias("session_start"),
        F.max("sent_at").alias("session_end"),
        count("*").alias("ticks"),
        count_if(col("close_price") > 0).alias("priced_ticks"),
    )


def merge_sessions(sessions_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each ticker's sessions that overlap or are at most ``gap`` apart."""
    ticker_window = Window.partitionBy("ticker").orderBy("session_start")
    max_previous_end = F.max(unix_micros("session_end")).over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "follows_gap",
            unix_micros("session_start") - max_previous_end > to_micros(gap),
        )
        .withColumn("session_no", count_if("follows_gap").over(ticker_window))
        .groupBy("ticker", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("ticks").alias("ticks"),
            F.sum("priced_ticks").alias("priced_ticks"),
        )
        .drop("session_no")
    )


def stream_feed_sessions(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Sessionize ticks into ``feed_sessions``. A late-arriving tick may merge two stored sessions."""
    table = feed_sessions(lake)

    def process_batch(ticks_df: DataFrame, batch: Batch) -> None:
        snapshot = table.before(batch)
        (min_sent_micros,) = ticks_df.agg(unix_micros(F.min("sent_at"))).first()
        if min_sent_micros is not None:
            stored_df = snapshot.since(
                datetime_from_micros(min_sent_micros) - SESSION_GAP
            )
            merged_df = merge_sessions(
                stored_df.unionByName(
                    build_partial_sessions(ticks_df), allowMissingColumns=True
                )
            )
            previous_df = stored_df.select(
                *table.key, struct("session_end", "ticks").alias("old")
            )
            changes_df = merged_df.join(previous_df, table.key, "full").filter(
                "ticks IS DISTINCT FROM old.ticks"
            )
            # A session merged into another gets a tombstone that carries its last stored version.
            last_values = {
                name: coalesce(name, f"old.{name}") for name in ("session_end", "ticks")
            }
            snapshot.upsert(
                changes_df.withColumns(
                    {"is_deleted": col("ticks").isNull()} | last_values
                )
            )

    close_prices_df = (
        parse_valid_ticks(messages)
        .dropna(subset="ticker")
        .select("ticker", "sent_at", "close_price")
    )
    return start_foreach_batch(
        close_prices_df, process_batch, lake.checkpoint("feed_sessions"), interval
    )


def with_landing_status(
    sent_df: DataFrame, landed_df: DataFrame, deadline: timedelta = LANDING_DEADLINE
) -> DataFrame:
    """Add ``is_landed``: whether a row with the same ``MESSAGE_ID_COLUMNS`` landed within ``deadline`` after ``sent_at``.

    Timestamps are grouped into ``deadline``-sized buckets. Only the last landing in a message's own bucket and the
    first in the next matter, so each message joins to one aggregated row, however often it was sent or landed.
    Buckets that match no sent message are filtered out before any shuffle.
    """
    bucket_micros = to_micros(deadline)
    landed_micros = unix_micros("ingestion_time")
    sent_micros = unix_micros("sent_at")
    landing_bucket = unix_micros(floor_timestamp("ingestion_time", deadline))
    bucketed_sent_df = sent_df.withColumn(
        "slot", unix_micros(floor_timestamp("sent_at", deadline))
    )
    bucketed_landed_df = landed_df.withColumn(
        "slot", explode(array(landing_bucket, landing_bucket - bucket_micros))
    )
    bucket_bounds_df = (
        bloom_semi_join(
            bucketed_landed_df, bucketed_sent_df, *MESSAGE_ID_COLUMNS, "slot"
        )
        .groupBy(*MESSAGE_ID_COLUMNS, "slot")
        .agg(
            F.max(when(col("slot") == landing_bucket, landed_micros)).alias(
                "last_in_slot"
            ),
            F.min(when(col("slot") < landing_bucket, landed_micros)).alias(
                "first_in_next"
            ),
        )
    )
    is_within_deadline = (col("last_in_slot") >= sent_micros) | (
        col("first_in_next") <= sent_micros + bucket_micros
    )
    is_landed = is_within_deadline.eqNullSafe(True).alias("is_landed")
    return lookup(
        bucketed_sent_df, bucket_bounds_df, [*MESSAGE_ID_COLUMNS, "slot"]
    ).select(*sent_df.columns, is_landed)


def stream_overdue_messages(
    messages: DataFrame, raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``unlanded_messages`` by reconciling the feed with the raw price log. Either stream may lag the other."""
    schema = f"{_SEND_SCHEMA}, ingestion_time timestamp"
    key_columns = [*MESSAGE_ID_COLUMNS, "ingestion_time"]
    tables = unlanded_messages(lake), LiveTable(
        lake.live / "landings", schema, key_columns, [], col("ingestion_time")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        pending, landings = (table.before(batch) for table in tables)
        new_sent_df, new_landed_df = (
            batch_df.filter(table.time.isNotNull()).select(*table.key)
            for table in tables
        )
        # Newly landed rows can match pending messages sent just before them, and new messages may have landed already.
        # Look up pending messages by time only, since ``with_landing_status`` filters the landed rows by key.
        stored_sent_df = pending.near(
            new_landed_df, [], landings.time, -LANDING_DEADLINE
        )
        stored_landed_df = landings.near(
            new_sent_df, MESSAGE_ID_COLUMNS, pending.time, LANDING_DEADLINE
        )
        sent_df = new_sent_df.withColumn("is_stored", lit(False)).union(
            stored_sent_df.withColumn("is_stored", lit(True))
        )
        changes_df = with_landing_status(
            sent_df, new_landed_df.union(stored_landed_df)
        ).filter("is_landed = is_stored")
        pending.upsert(changes_df.withColumnRenamed("is_landed", "is_deleted"))
        landings.upsert(new_landed_df)

    combined_df = get_topic_message_ids(messages).unionByName(
        get_raw_message_ids(raw), allowMissingColumns=True
    )
    return start_foreach_batch(
        combined_df.dropna(subset=MESSAGE_ID_COLUMNS),
        process_batch,
        lake.checkpoint("unlanded_messages"),
        interval,
    )
