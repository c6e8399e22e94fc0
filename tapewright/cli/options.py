"""Helpers for declaring CLI commands, and the options they share."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from tapewright.lake import Lake
from tapewright.sources import datasets
from tapewright.sources.topics import KafkaTopic, ParquetFeed, Sink, Source, TextTopic

Option = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], int | None]

# Exit status when data quality checks fail. Unhandled exceptions exit with 1, and usage errors with 2.
EXIT_CHECKS_FAILED = 3


@dataclass(frozen=True)
class Command:
    """A CLI handler and its options. The handler's name and docstring provide the command name and help text."""

    run: CommandHandler
    options: Sequence[Option] = ()
    needs_spark: bool = True

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run)


def option(*flags: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def sink(address: str) -> Sink:
    """Parse a sink address: ``kafka://SERVERS/TOPIC``, or ``text:FOLDER`` for files with one message per line.

    A Kafka address accepts options as a query string, e.g. ``?minPartitions=64``. The ``key`` option names the field
    to use as the message key.
    """
    scheme, _, path = address.partition(":")
    location, _, query = path.partition("?")
    servers, _, topic = location.removeprefix("//").partition("/")
    if scheme == "kafka" and servers and topic:
        options = dict(parse_qsl(query))
        key_field = options.pop("key", None)
        return KafkaTopic(servers, topic, options, key_field)
    if scheme == "text" and path:
        return TextTopic(path)
    raise ArgumentTypeError(f"{address!r} is not the address of a topic, see --help")


def source(address: str) -> Source:
    """Parse a source address: any ``sink`` address, or ``parquet:FOLDER`` for an archived topic."""
    scheme, _, path = address.partition(":")
    return ParquetFeed(path) if scheme == "parquet" and path else sink(address)


LAKE_OPTIONS = (
    option(
        "--lake", required=True, metavar="ROOT", help="the folder that holds the layers"
    ),
    option(
        "--archive",
        metavar="DIR",
        help="a data folder whose raw logs count as the start of the lake's own",
    ),
    option(
        "--staging-layer", metavar="NAME", help="another name for the staging layer"
    ),
    option(
        "--analytics-layer", metavar="NAME", help="another name for the analytics layer"
    ),
)
DATA_OPTION = option(
    "--data", required=True, metavar="DIR", help="the folder of the input datasets"
)
TICKERS_OPTION = option(
    "--tickers",
    nargs="+",
    metavar="TICKER",
    help="the tickers to take (default: the tracked symbols)",
)
FULL_REFRESH_OPTION = option(
    "--full", action="store_true", help="rebuild staging from the whole log"
)
RUN_TIME_OPTION = option(
    "--now",
    required=True,
    type=instant,
    metavar="TIME",
    help="the run's clock, the same in a retry",
)


def get_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(
        spark,
        options.lake,
        options.archive,
        options.staging_layer,
        options.analytics_layer,
    )


def require_populated_lake(spark: SparkSession, options: Namespace) -> Lake:
    """Return the lake, or raise if it has no raw logs or archive, so a mistyped root does not produce empty tables."""
    lake = get_lake(spark, options)
    if not (
        lake.archive
        or lake.raw_prices.folder.exists()
        or lake.raw_companies.folder.exists()
    ):
        raise FileNotFoundError(f"Nothing has been loaded into {lake.root}")
    return lake


def resolve_tickers(
    spark: SparkSession, options: Namespace
) -> DataFrame | Sequence[str]:
    return options.tickers or datasets.tracked_symbols(spark, options.data)
