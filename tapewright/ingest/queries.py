"""Named queries that run the ingestion jobs on a data folder and return the stored results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewright.functions.documents import (
    extract_json_fields,
    extract_json_text,
    key_count,
)
from tapewright.ingest import polls
from tapewright.ingest.company_docs import ingest_companies
from tapewright.ingest.messages import validate_messages
from tapewright.ingest.staged_files import load_staged_lines
from tapewright.lake import create_temp_lake
from tapewright.models.prices import MEASURE_KEYS, TICK_SCHEMA
from tapewright.operators.joins import filter_by_tickers
from tapewright.operators.rows import split_bad_records
from tapewright.sources import datasets
from tapewright.sources.scratch import create_scratch_folder
from tapewright.sources.topics import PARTITION_COLUMN, TextTopic

# Ingestion time for the named queries that load company documents. Fixed so that results are reproducible.
COMPANY_LOAD_TIME = datetime(2026, 2, 21, 1, tzinfo=UTC)


def publish_latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each poll's latest bar per ticker as a JSON message, and read the messages back."""
    frames = datasets.bar_frames(spark, data_dir)
    topic = TextTopic(create_scratch_folder(spark, "topic").path)
    polls.publish_ticks(frames, polls.get_frame_tickers(frames), topic)
    messages = spark.read.json(topic.path, TICK_SCHEMA, mode="FAILFAST")
    measures = (col(key).alias(name) for name, key in MEASURE_KEYS.items())
    return messages.select("ticker", "event_time", "processing_time", *measures)


def unpivot_bar_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide poll frames into a long-format history, keeping the latest version of each bar."""
    return polls.build_bar_history(datasets.bar_frames(spark, data_dir))


def latest_tracked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's latest bar for each tracked symbol."""
    latest_bars = polls.get_latest_bars(datasets.minute_bars(spark, data_dir))
    return filter_by_tickers(latest_bars, datasets.tracked_symbols(spark, data_dir))


def rejected_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason and original payload."""
    quarantine = create_temp_lake(spark).rejected_messages()
    quarantine.append(
        split_bad_records(
            validate_messages(datasets.tick_messages(spark, data_dir))
        ).rejected,
        "archive",
    )
    return quarantine.read().drop(PARTITION_COLUMN)


def ingest_company_metadata(
    spark: SparkSession, data_dir: str, now: datetime = COMPANY_LOAD_TIME
) -> DataFrame:
    """Stage and load the tracked tickers' company documents, and summarize each loaded envelope."""
    lake = create_temp_lake(spark)
    docs = datasets.company_docs(spark, data_dir)
    tickers = datasets.tracked_symbols(spark, data_dir)
    ingest_companies(
        docs, tickers, lake.company_stage, lake.raw_companies, lake.failed_fetches, now
    )
    fields = extract_json_fields("record_content", "ticker", "extracted_at", "raw_data")
    envelopes = lake.raw_companies.read().select("ingestion_time", fields)
    return envelopes.select(
        "ticker",
        "extracted_at",
        "ingestion_time",
        extract_json_text("raw_data", "longName").alias("long_name"),
        key_count("raw_data").alias("field_count"),
    )


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending files from the shared stage into the two raw logs, and return row counts per file."""
    lake = create_temp_lake(spark)
    load_staged_lines(datasets.staged_lines(spark, data_dir), lake)
    return lake.loaded_files.read()
