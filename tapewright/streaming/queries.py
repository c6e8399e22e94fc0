"""Named queries that replay a data folder through the streaming jobs and return their final tables.

Each replay runs as several micro-batches, and the job is stopped and resumed between them.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple
from pyspark.sql.streaming import StreamingQuery

from tapewright.functions.documents import key_count
from tapewright.ingest.messages import INGESTION_TIME_KEY
from tapewright.ingest.queries import COMPANY_LOAD_TIME
from tapewright.lake import Lake, create_temp_lake
from tapewright.models import marts, views
from tapewright.operators.sizing import repartition_small_scan
from tapewright.plans.star import refresh_star_schema
from tapewright.sources import datasets
from tapewright.sources.folders import Folder
from tapewright.streaming import changes, current, enrichment, landing, monitors
from tapewright.streaming.replay import Archive, FileArchive, replay

Job = Callable[..., StreamingQuery]


def land_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tick feed into the raw price log with ``sent_at`` as the ingestion time, and summarise each document."""
    lake = _replay_feed(
        spark, data_dir, partial(landing.stream_to_raw, clock=col("sent_at"))
    )
    return lake.raw_prices.read().select(
        "message_offset",
        "ingestion_time",
        json_tuple("record_content", "ticker", "event_time", INGESTION_TIME_KEY).alias(
            "ticker", "event_time", "stamp"
        ),
        key_count("record_content").alias("key_count"),
    )


def feeds_to_star_schema(
    spark: SparkSession, data_dir: str, now: datetime = COMPANY_LOAD_TIME
) -> DataFrame:
    """Ingest both feeds into an empty lake, then build and test the star schema."""
    lake = _replay_feed(
        spark, data_dir, partial(landing.stream_to_raw, clock=col("sent_at"))
    )
    refresh_star_schema(
        lake,
        datasets.company_docs(spark, data_dir),
        datasets.tracked_symbols(spark, data_dir),
        now,
    )
    return marts.with_company(
        lake.fact.read(), lake.dimension.read(), "company_name", "sector", "currency"
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each bar directly from the feed."""
    lake = _replay_feed(spark, data_dir, current.stream_latest_prices)
    return current.live_prices(lake).read().drop("processing_time")


def stream_five_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute candles, updating them for revised or late-arriving bars."""
    return (
        current.live_candles(_replay_feed(spark, data_dir, current.stream_candles))
        .read()
        .drop("built_at")
    )


def stream_company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the company dimension as snapshots are ingested."""
    lake = create_temp_lake(spark)
    log_archive = _log_archive(spark, data_dir, datasets.COMPANY_LOG)
    replay(partial(current.stream_company_dimension, lake=lake), log_archive)
    return current.live_dimension(lake).read().drop("extracted_at")


def stream_enriched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live ticks with company attributes and the price change from the previous day's close."""
    lookups = enrichment.materialize_lookups(
        views.dimension(spark, data_dir), views.price_staging(spark, data_dir)
    )
    job = partial(enrichment.stream_enriched_ticks, lookups=lookups)
    return enrichment.enriched_ticks(_replay_feed(spark, data_dir, job)).read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping only ticks that change their bar."""
    return changes.tick_changes(
        _replay_feed(spark, data_dir, changes.stream_drop_resends, in_order=True)
    ).read()


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a ticker's live price moves by more than one percent between updates."""
    return changes.price_alerts(
        _replay_feed(spark, data_dir, changes.stream_price_jump_alerts, in_order=True)
    ).read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's activity to expose gaps in the feed."""
    lake = _replay_feed(spark, data_dir, monitors.stream_feed_sessions)
    return monitors.feed_sessions(lake).read()


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's messages, payload bytes and invalid messages per sliding window."""
    return monitors.topic_health(
        _replay_feed(spark, data_dir, monitors.stream_topic_health)
    ).read()


def stream_overdue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally reconcile the feed with the raw log, and return the messages not landed within ten minutes."""
    lake = create_temp_lake(spark)
    log_archive = _log_archive(spark, data_dir, datasets.PRICE_LOG)
    replay(
        partial(monitors.stream_overdue_messages, lake=lake),
        _feed_archive(spark, data_dir),
        log_archive,
    )
    return monitors.unlanded_messages(lake).read().drop("processing_time")


def _feed_archive(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> Archive | FileArchive:
    """Return the feed's source files, or a copy range-partitioned by offset if there are too few or order matters."""
    file_archive = FileArchive(
        Folder(spark, data_dir) / "tick_messages.parquet", datasets.MESSAGE_SCHEMA
    )
    if file_archive.fills_its_batches() and not in_order:
        return file_archive
    return Archive(datasets.tick_messages(spark, data_dir), "message_offset")


def _log_archive(
    spark: SparkSession, data_dir: str, name: str
) -> Archive | FileArchive:
    file_archive = FileArchive(
        Folder(spark, data_dir) / f"{name}.parquet", datasets.RAW_SCHEMA
    )
    if file_archive.fills_its_batches():
        return file_archive
    return Archive(
        repartition_small_scan(
            datasets.read_dataset(spark, data_dir, name, datasets.RAW_SCHEMA)
        ),
        "ingestion_time",
    )


def _replay_feed(
    spark: SparkSession, data_dir: str, job: Job, in_order: bool = False
) -> Lake:
    lake = create_temp_lake(spark)
    replay(partial(job, lake=lake), _feed_archive(spark, data_dir, in_order))
    return lake
