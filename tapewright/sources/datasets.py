"""Readers for the input datasets: Parquet files or directories named ``<dataset>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.operators.sizing import repartition_small_scan

RAW_SCHEMA = "record_content string, ingestion_time timestamp"
MESSAGE_SCHEMA = "message_offset bigint, sent_at timestamp, payload string"
LINE_SCHEMA = "file_id bigint, file_name string, put_at timestamp, line_text string"
DOC_SCHEMA = "ticker string, fetched_at timestamp, info_json string"
BAR_SCHEMA = (
    "ticker string, bar_time timestamp, open_price double, high_price double, low_price double, "
    "close_price double, volume double"
)

PRICE_LOG = "stock_prices_json"
COMPANY_LOG = "company_info_json"


def price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only log of ingested ticks."""
    return repartition_small_scan(read_dataset(spark, data_dir, PRICE_LOG, RAW_SCHEMA))


def company_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only log of company envelopes."""
    return repartition_small_scan(
        read_dataset(spark, data_dir, COMPANY_LOG, RAW_SCHEMA)
    )


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages of the tick topic."""
    return repartition_small_scan(
        read_dataset(spark, data_dir, "tick_messages", MESSAGE_SCHEMA)
    )


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the pending files in the stage shared by both feeds."""
    return repartition_small_scan(
        read_dataset(spark, data_dir, "staged_lines", LINE_SCHEMA)
    )


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provider's history of completed one-minute bars. Rows with the same ticker and minute are duplicates."""
    return read_dataset(spark, data_dir, "minute_bars", BAR_SCHEMA)


def bar_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote poller's wide-format frames. The schema is inferred, as it depends on the tickers polled."""
    return spark.read.parquet(f"{data_dir}/bar_frames.parquet")


def company_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provider's responses to company lookups."""
    return read_dataset(spark, data_dir, "company_docs", DOC_SCHEMA)


def tracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of tracked symbols."""
    return read_dataset(spark, data_dir, "tracked_symbols", "ticker string")


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a dataset with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
