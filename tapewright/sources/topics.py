"""Tick message sources and sinks. Each source is a stream of ``message_offset``, ``sent_at`` and ``payload``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from tapewright.functions.documents import extract_json_text
from tapewright.sources.datasets import MESSAGE_SCHEMA

PARTITION_COLUMN = "topic_partition"


class Source(Protocol):
    """A streaming source of messages."""

    def read_stream(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        """Read from the beginning. ``batch_size`` caps a micro-batch: in messages for Kafka, otherwise in files."""


class Sink(Protocol):
    """A destination for messages."""

    def send(self, messages: DataFrame) -> None:
        """Publish the strings in the only column, ``value``, as UTF-8 messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` are passed through to it.

    Messages include ``topic_partition`` because offsets are only ordered within a partition. If ``key_field`` is set,
    that JSON field is used as the message key, so messages with the same key go to the same partition.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    key_field: str | None = None

    def read_stream(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        records = _create_stream_reader(spark, "maxOffsetsPerTrigger", batch_size).load(
            format="kafka", **{**options, **self.options}
        )
        return messages_from_records(records)

    def send(self, messages: DataFrame) -> None:
        if self.key_field:
            messages = messages.withColumn(
                "key", extract_json_text("value", self.key_field)
            )
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.write.save(format="kafka", **{**options, **self.options})


@dataclass(frozen=True)
class TextTopic:
    """A directory of text files, one message per line. Offsets are null; ``sent_at`` is the file modification time."""

    path: str

    def read_stream(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        lines = _create_stream_reader(spark, "maxFilesPerTrigger", batch_size).text(
            self.path
        )
        return lines.select(
            lit(None).cast("long").alias("message_offset"),
            col("_metadata.file_modification_time").alias("sent_at"),
            col("value").alias("payload"),
        )

    def send(self, messages: DataFrame) -> None:
        messages.write.mode("append").text(self.path)


@dataclass(frozen=True)
class ParquetFeed:
    """A streaming source over a directory of Parquet files. The default schema is that of a topic archive."""

    path: str
    schema: str = MESSAGE_SCHEMA

    def read_stream(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        reader = _create_stream_reader(spark, "maxFilesPerTrigger", batch_size).schema(
            self.schema
        )
        return reader.parquet(self.path, recursiveFileLookup=True)


def messages_from_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message columns."""
    return records.select(
        col("offset").alias("message_offset"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
        col("partition").alias(PARTITION_COLUMN),
    )


def get_partition_columns(messages: DataFrame) -> list[str]:
    """Return a list with the topic partition column name, or an empty list if the feed is unpartitioned."""
    return [name for name in messages.columns if name == PARTITION_COLUMN]


def _create_stream_reader(
    spark: SparkSession, limit_option: str, batch_size: int | None
) -> DataStreamReader:
    return (
        spark.readStream
        if batch_size is None
        else spark.readStream.option(limit_option, batch_size)
    )
