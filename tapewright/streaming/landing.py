"""Ingest the tick feed into the raw price log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tapewright.ingest.messages import validate_messages, add_ingestion_time_to_payload
from tapewright.lake import Lake
from tapewright.operators.rows import split_bad_records
from tapewright.sources.live import Batch
from tapewright.streaming.runner import start_foreach_batch


def stream_to_raw(
    messages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    clock: Column | None = None,
) -> StreamingQuery:
    """Timestamp each message and append it to the raw price log exactly once. Invalid messages are quarantined.

    ``clock`` supplies the ``ingestion_time``. It defaults to the batch timestamp, which Spark stores in
    the checkpoint, so a replayed batch gets the same value.
    """
    timestamped = messages.withColumn(
        "ingestion_time", current_timestamp() if clock is None else clock
    )
    quarantine = lake.rejected_messages()

    def process_batch(validated: DataFrame, batch: Batch) -> None:
        accepted, rejected = split_bad_records(validated)
        quarantine.append(rejected, batch.load)
        # Resolve the log on every batch, as it may have been compacted since the last one.
        lake.raw_prices.append(add_ingestion_time_to_payload(accepted), batch.load)

    return start_foreach_batch(
        validate_messages(timestamped),
        process_batch,
        lake.checkpoint("landing"),
        interval,
    )
