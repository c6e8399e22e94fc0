"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapewright.sources.folders import Folder
from tapewright.sources.live import Batch
from tapewright.sources.scratch import cached

BatchHandler = Callable[[DataFrame, Batch], None]


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Cache each micro-batch and call ``handler(batch_df, batch)`` on it, resuming from the checkpoint.

    With a trigger ``interval``, such as "10 seconds", the query runs until it is stopped. Without one it
    processes all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            handler(batch_df, Batch(query_id, batch_id))

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint.path)
