"""Reconciliation audits that compare source data with the raw logs and staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    md5,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tapewright.functions.evaluation import evaluate_once
from tapewright.functions.numbers import finite_or_null
from tapewright.functions.times import utc_wall_clock
from tapewright.ingest.messages import (
    MESSAGE_ID_COLUMNS,
    get_raw_message_ids,
    get_topic_message_ids,
)
from tapewright.ingest.staged_files import classify_lines
from tapewright.models.prices import trade_date
from tapewright.operators.joins import lookup, bloom_semi_join
from tapewright.sources.scratch import materialize

CLOSE_TOLERANCE = 0.000001


def reconcile_topic(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Return topic messages whose count differs in the raw log, labeled as duplicated, lost or pending.

    Messages found only in the log are expected, because topic retention is limited. The log is therefore filtered
    before the shuffle: first on the event time string, which has low cardinality at any topic size, then on the full key.
    """
    topic_ids = materialize(get_topic_message_ids(messages).drop("message_offset"))
    raw_ids = bloom_semi_join(
        bloom_semi_join(get_raw_message_ids(raw), topic_ids, "event_time"),
        topic_ids,
        *MESSAGE_ID_COLUMNS
    )
    all_ids = topic_ids.unionByName(raw_ids, allowMissingColumns=True)
    message_counts = all_ids.groupBy(*MESSAGE_ID_COLUMNS).agg(
        count("sent_at").alias("sent_count"),
        count("ingestion_time").alias("landed_count"),
        F.min("sent_at").alias("first_sent_at"),
    )
    sent_count = col("sent_count")
    landed_count = col("landed_count")
    is_overdue = col("first_sent_at") < raw.agg(F.max("ingestion_time")).scalar()
    status = (
        when(landed_count > sent_count, "duplicated")
        .when(is_overdue, "lost")
        .otherwise("pending")
    )
    return message_counts.filter(
        (sent_count > 0) & (sent_count != landed_count)
    ).withColumn("status", status)


def compute_staged_file_overlap(
    lines: DataFrame, price_log: DataFrame, company_log: DataFrame
) -> DataFrame:
    """Count the lines in each staged file that would be duplicates if loaded.

    A document counts as ``already_loaded`` if a raw log contains the same text, otherwise as ``in_earlier_upload`` if
    an earlier file contains it, otherwise as ``new_lines``. Lines the loader would reject count as ``rejected_lines``.
    Blank lines are not counted, but every file gets an output row.
    """
    upload = struct("put_at", "file_id", "file_name").alias("upload")
    classified = materialize(
        classify_lines(lines).select(upload, "kind", _hash_text("line_text"))
    )
    is_document = col("kind").isin("price", "company")
    staged = classified.filter(is_document)
    raw_digests = price_log.unionByName(company_log).select(
        evaluate_once(_hash_text("record_content")).alias("digest")
    )
    loaded = bloom_semi_join(raw_digests, staged, "digest").groupBy("digest").count()
    digest_lookup = (
        staged.groupBy("digest")
        .agg(F.min("upload").alias("first_upload"))
        .join(loaded, "digest", "left")
    )
    is_loaded = col("count").isNotNull()
    is_first_upload = col("upload") == col("first_upload")
    return (
        lookup(staged, digest_lookup, "digest")
        .unionByName(classified.filter(~is_document), allowMissingColumns=True)
        .groupBy("upload.file_id", "upload.file_name", "upload.put_at")
        .agg(
            count_if(is_loaded).alias("already_loaded"),
            count_if(~is_loaded & ~is_first_upload).alias("in_earlier_upload"),
            count_if(~is_loaded & is_first_upload).alias("new_lines"),
            count_if(col("kind") == "rejected").alias("rejected_lines"),
        )
    )


def reconcile_provider(staging: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Compare the close prices of staged live bars with the provider's final bars, per ticker and day."""
    staged_closes = staging.select(
        "ticker", "trade_timestamp", col("close_price").alias("staged")
    ).dropna()
    provider_closes = minute_bars.select(
        "ticker",
        utc_wall_clock("bar_time").alias("trade_timestamp"),
        zeroifnull(finite_or_null(col("close_price"))).alias("provided"),
    )
    # A single aggregation deduplicates the provider's bars and matches them to the staged bars.
    bars = (
        staged_closes.unionByName(provider_closes, allowMissingColumns=True)
        .groupBy("ticker", "trade_timestamp")
        .agg(F.max("staged").alias("staged"), F.max("provided").alias("provided"))
    )
    staged_close = col("staged")
    provider_close = col("provided")
    close_diff = F.abs(staged_close - provider_close)
    return bars.groupBy("ticker", trade_date().alias("trade_date")).agg(
        count_if(close_diff <= CLOSE_TOLERANCE).alias("equal_bars"),
        count_if(close_diff > CLOSE_TOLERANCE).alias("differing_bars"),
        count_if(provider_close.isNull()).alias("only_staged"),
        count_if(staged_close.isNull()).alias("only_provider"),
        F.max(when((staged_close > 0) & (provider_close > 0), close_diff)).alias(
            "max_close_gap"
        ),
    )


def _hash_text(column_name: str) -> Column:
    """Return a 16-byte MD5 digest of a string column, to avoid shuffling the full text."""
    return unhex(md5(column_name)).alias("digest")
