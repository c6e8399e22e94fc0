"""Commands that start streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewright.cli.options import LAKE_OPTIONS, Command, get_lake, option, source
from tapewright.lake import Lake
from tapewright.streaming import changes, current, enrichment, landing, monitors


def _start_enrichment_stream(
    messages: DataFrame, lake: Lake, interval: str | None
) -> StreamingQuery:
    lookups = enrichment.materialize_lookups(
        lake.dimension.published(), lake.price_staging.published()
    )
    return enrichment.stream_enriched_ticks(messages, lake, lookups, interval)


def _start_landing_monitor(
    messages: DataFrame, lake: Lake, interval: str | None
) -> StreamingQuery:
    return monitors.stream_overdue_messages(
        messages, lake.raw_prices.read_stream(), lake, interval
    )


FEED_JOBS = {
    "land": landing.stream_to_raw,
    "prices": current.stream_latest_prices,
    "candles": current.stream_candles,
    "enrich": _start_enrichment_stream,
    "changes": changes.stream_drop_resends,
    "alerts": changes.stream_price_jump_alerts,
    "sessions": monitors.stream_feed_sessions,
    "health": monitors.stream_topic_health,
    "overdue": _start_landing_monitor,
}


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the tick feed, resuming from its last checkpoint."""
    messages = options.topic.read_stream(spark, options.batch_size)
    FEED_JOBS[options.job](
        messages, get_lake(spark, options), options.interval
    ).awaitTermination()


def stream_dimension(spark: SparkSession, options: Namespace) -> None:
    """Keep the live company dimension in sync with the raw company log."""
    lake = get_lake(spark, options)
    current.stream_company_dimension(
        lake.raw_companies.read_stream(), lake, options.interval
    ).awaitTermination()


_TOPIC_OPTION = option(
    "--topic",
    required=True,
    type=source,
    help="kafka://SERVERS/TOPIC, text:FOLDER or parquet:FOLDER",
)
_BATCH_SIZE_OPTION = option(
    "--batch-size",
    type=int,
    metavar="N",
    help="at most N messages of Kafka, or N files, per batch",
)
_INTERVAL_OPTION = option(
    "--interval",
    help='keep running with a batch this often, such as "1 minute" (default: catch up)',
)

COMMANDS = (
    Command(
        stream,
        (
            option("job", choices=FEED_JOBS),
            *LAKE_OPTIONS,
            _TOPIC_OPTION,
            _BATCH_SIZE_OPTION,
            _INTERVAL_OPTION,
        ),
    ),
    Command(stream_dimension, (*LAKE_OPTIONS, _INTERVAL_OPTION)),
)
