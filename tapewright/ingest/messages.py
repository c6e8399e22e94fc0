"""Convert topic messages to raw rows and typed ticks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from tapewright.functions.documents import (
    is_json_object,
    extract_json_fields,
    rejection_reason,
    set_json_field,
)
from tapewright.functions.times import iso_timestamp
from tapewright.models.prices import TICK_COLUMNS, screen_ticks
from tapewright.operators.rows import keep_if_rejected, split_bad_records
from tapewright.sources.topics import get_partition_columns

INGESTION_TIME_KEY = "INGESTION_TIME"
# String fields that uniquely identify each published message for a bar, in both the topic and the raw log.
MESSAGE_ID_COLUMNS = ("ticker", "event_time", "processing_time")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for messages that can be ingested."""
    return messages.withColumn("reason", rejection_reason(col("payload")))


def add_ingestion_time_to_payload(messages: DataFrame) -> DataFrame:
    """Add ``record_content``: the payload with ``ingestion_time`` stored under ``INGESTION_TIME_KEY``."""
    time_json = concat(lit('"'), iso_timestamp("ingestion_time"), lit('"'))
    return messages.withColumn(
        "record_content", set_json_field(col("payload"), INGESTION_TIME_KEY, time_json)
    )


def parse_and_validate_feed(messages: DataFrame) -> DataFrame:
    """Parse messages into typed ticks, with a rejection ``reason`` for those that fail validation or parsing.

    ``sent_at`` is used as the ingestion time. Only rejected rows retain their ``payload``.
    """
    validated = validate_messages(messages).withColumnRenamed(
        "reason", "message_reason"
    )
    raw = validated.withColumns(
        {"record_content": col("payload"), "ingestion_time": col("sent_at")}
    )
    ticks = screen_ticks(raw).withColumn("reason", coalesce("message_reason", "reason"))
    offset_columns = ["message_offset", *get_partition_columns(messages)]
    return ticks.select(
        *offset_columns, "sent_at", *TICK_COLUMNS, "reason", keep_if_rejected("payload")
    )


def parse_valid_ticks(messages: DataFrame) -> DataFrame:
    """Return only the valid rows from ``parse_and_validate_feed``."""
    return split_bad_records(parse_and_validate_feed(messages)).accepted.drop("payload")


def get_topic_message_ids(messages: DataFrame) -> DataFrame:
    """Extract ``MESSAGE_ID_COLUMNS`` from every message whose payload is a valid JSON object."""
    accepted = messages.filter(is_json_object(col("payload")))
    return accepted.select(
        "message_offset", "sent_at", extract_json_fields("payload", *MESSAGE_ID_COLUMNS)
    )


def get_raw_message_ids(raw: DataFrame) -> DataFrame:
    """Extract ``MESSAGE_ID_COLUMNS`` from every raw row."""
    return raw.select(
        "ingestion_time", extract_json_fields("record_content", *MESSAGE_ID_COLUMNS)
    )
