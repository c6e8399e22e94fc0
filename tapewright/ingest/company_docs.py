"""Load the provider's company documents into the raw company log."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from tapewright.functions.documents import rejection_reason, set_json_field
from tapewright.functions.times import iso_timestamp
from tapewright.operators.joins import filter_by_tickers
from tapewright.operators.rows import split_bad_records
from tapewright.sources.folders import Folder
from tapewright.sources.logs import AppendLog, RawLog
from tapewright.sources.scratch import cached
from tapewright.sources.stage import load_new_uploads, stage_ndjson


def build_company_envelopes(docs: DataFrame) -> DataFrame:
    """Wrap each document, unmodified, as ``raw_data`` in an envelope with its ticker and fetch time."""
    metadata = to_json(
        struct("ticker", iso_timestamp("fetched_at").alias("extracted_at"))
    )
    return docs.select(
        set_json_field(metadata, "raw_data", col("info_json")).alias("record_content")
    )


def ingest_companies(
    docs: DataFrame,
    tickers: DataFrame | Sequence[str],
    stage: Folder,
    raw_log: RawLog,
    failed_fetches: AppendLog,
    now: datetime,
) -> None:
    """Stage and load the given tickers' documents with ingestion time ``now``. Failed fetches are quarantined.

    The upload name is derived from ``now``, so retrying with the same value is idempotent: it resumes the
    interrupted run without loading duplicates.
    """
    upload_name = f"companies-{now.astimezone(UTC):%Y%m%dT%H%M%S%f}"
    if not (stage / upload_name).is_finished():
        tracked_docs = filter_by_tickers(docs, tickers)
        with cached(
            tracked_docs.withColumn("reason", rejection_reason(col("info_json")))
        ) as validated:
            accepted, rejected = split_bad_records(validated)
            failed_fetches.append(rejected, upload_name)
            stage_ndjson(build_company_envelopes(accepted), stage / upload_name)
    load_new_uploads(stage, raw_log, now)
