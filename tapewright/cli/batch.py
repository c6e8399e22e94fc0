"""Batch commands that load, build and repair the lake."""

from argparse import Namespace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tapewright.cli.options import (
    EXIT_CHECKS_FAILED,
    RUN_TIME_OPTION,
    DATA_OPTION,
    FULL_REFRESH_OPTION,
    LAKE_OPTIONS,
    TICKERS_OPTION,
    Command,
    require_populated_lake,
    instant,
    get_lake,
    option,
    sink,
    resolve_tickers,
)
from tapewright.ingest import company_docs, polls, staged_files
from tapewright.models.marts import MART_CHECKS
from tapewright.operators.checks import parse_checks
from tapewright.plans import repairs, staging, star
from tapewright.sources import datasets
from tapewright.sources.folders import Folder
from tapewright.sources.topics import TextTopic

STAGING_TABLES = {"prices": staging.price_staging, "companies": staging.company_staging}


def publish_ticks(spark: SparkSession, options: Namespace) -> None:
    """Publish the last bar per ticker from each new poll as a JSON message."""
    if not (options.record or isinstance(options.topic, TextTopic)):
        raise ValueError(
            "A Kafka topic needs --record, a folder in which to remember the published polls"
        )
    checkpoint_dir = Folder(spark, options.record or f"{options.topic.path}/_published")
    frames = datasets.bar_frames(spark, options.data)
    polls.publish_new_polls(
        frames,
        options.tickers or polls.get_frame_tickers(frames),
        options.topic,
        checkpoint_dir,
    )


def ingest_companies(spark: SparkSession, options: Namespace) -> None:
    """Stage company documents as compressed files and load them idempotently."""
    lake = get_lake(spark, options)
    docs = datasets.company_docs(spark, options.data)
    company_docs.ingest_companies(
        docs,
        resolve_tickers(spark, options),
        lake.company_stage,
        lake.raw_companies,
        lake.failed_fetches,
        options.now,
    )


def load_stage(spark: SparkSession, options: Namespace) -> None:
    """Load new newline-delimited JSON files from a stage directory into the two raw logs."""
    ingestion_time = options.now or datetime.now(UTC)
    staged_files.load_staged_folder(
        options.folder, get_lake(spark, options), ingestion_time, options.since
    )


def refresh_staging(spark: SparkSession, options: Namespace) -> None:
    """Upsert raw rows newer than the high-water mark into a staging table."""
    STAGING_TABLES[options.table](require_populated_lake(spark, options)).refresh(
        options.full, strict=options.strict
    )


def build(spark: SparkSession, options: Namespace) -> None:
    """Refresh both staging tables, then rebuild the dimension and fact tables."""
    star.build_star_schema(require_populated_lake(spark, options), options.full)


def check(spark: SparkSession, options: Namespace) -> int:
    """Run data quality checks on the published dimension and fact tables."""
    lake = get_lake(spark, options)
    checks = [
        *MART_CHECKS,
        *parse_checks(options.checks.read_text() if options.checks else ""),
    ]
    outcome = star.check_star_schema(lake, checks)
    if options.keep_failures:
        star.quarantine_failing_fact_rows(lake, checks)
    return _report_checks(outcome)


def daily_run(spark: SparkSession, options: Namespace) -> int:
    """Ingest company documents, build the star schema and run its data quality checks."""
    lake = get_lake(spark, options)
    docs = datasets.company_docs(spark, options.data)
    return _report_checks(
        star.refresh_star_schema(
            lake, docs, resolve_tickers(spark, options), options.now
        )
    )


def refresh_fact(spark: SparkSession, options: Namespace) -> None:
    """Like build, but rewrite only the dates that changed in the fact table."""
    lake = require_populated_lake(spark, options)
    star.build_fact_inputs(lake)
    _report_counts(star.refresh_fact(lake), "merge_action")


def publish_history(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the SCD Type 2 company dimension."""
    star.publish_company_history(require_populated_lake(spark, options))


def restate(spark: SparkSession, options: Namespace) -> None:
    """Rebuild only the given range of trade dates in price staging from the full raw log."""
    repairs.restate_trade_dates(
        require_populated_lake(spark, options), options.first, options.last
    )


def recover_skipped(spark: SparkSession, options: Namespace) -> None:
    """Stage late-arriving ticks that landed in the raw log behind the high-water mark."""
    _report_counts(
        repairs.recover_skipped_ticks(
            require_populated_lake(spark, options), options.since
        ),
        "merge_action",
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing or zeroed bars in price staging from the provider's history."""
    lake = require_populated_lake(spark, options)
    bars = datasets.minute_bars(spark, options.data)
    _report_counts(
        repairs.backfill_provider_bars(lake, bars, resolve_tickers(spark, options)),
        "merge_action",
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Switch to a compacted copy of the raw price log that excludes old superseded ticks."""
    report = repairs.compact_lake(
        require_populated_lake(spark, options), options.before
    )
    print(
        f"read {report.rows_read}, kept {report.rows_kept}, removed {report.rows_removed}"
    )


def reroute(spark: SparkSession, options: Namespace) -> None:
    """Switch to copies of both raw logs with misrouted documents moved to the correct log."""
    _report_counts(
        repairs.reroute_lake(require_populated_lake(spark, options)), "belongs_in"
    )


def _report_checks(outcome: star.CheckOutcome) -> int:
    for row in outcome.rows:
        status = "pass" if row.passed else f"FAIL ({row.failures})"
        print(f"{row.table_name}.{row.column_name} {row.check_name}: {status}")
    return 0 if outcome.passed else EXIT_CHECKS_FAILED


def _report_counts(df: DataFrame, column: str) -> None:
    counts = sorted(df.groupBy(column).count().collect())
    print(", ".join(f"{value} {count}" for value, count in counts) or "nothing to do")


_RECORD_OPTION = option(
    "--record",
    metavar="DIR",
    help="where published polls are remembered (default: inside a text topic)",
)
_SINCE_DATE_OPTION = option(
    "--since",
    type=date.fromisoformat,
    metavar="DATE",
    help="list only the subfolders from this date on",
)
_CHECKS_OPTION = option(
    "--checks",
    type=Path,
    metavar="FILE",
    help="a TOML file of further checks on staging or the marts",
)
_TOPIC_OPTION = option(
    "--topic", required=True, type=sink, help="kafka://SERVERS/TOPIC or text:FOLDER"
)
_POLLED_TICKERS_OPTION = option(
    "--tickers",
    nargs="+",
    metavar="TICKER",
    help="the tickers to publish (default: all that are polled)",
)
_LOAD_TIME_OPTION = option(
    "--now",
    type=instant,
    metavar="TIME",
    help="the ingestion time (default: the current time)",
)
_STRICT_OPTION = option(
    "--strict",
    action="store_true",
    help="fail on an unusable row and leave the table as it is",
)
_KEEP_FAILURES_OPTION = option(
    "--keep-failures",
    action="store_true",
    help="copy the failing fact rows to quarantine",
)
_SINCE_TIME_OPTION = option(
    "--since",
    type=instant,
    metavar="TIME",
    help="look only at rows ingested after this",
)
_BEFORE_OPTION = option(
    "--before",
    required=True,
    type=instant,
    metavar="TIME",
    help="keep all rows ingested from then on",
)
_DATE_RANGE_OPTIONS = tuple(
    option(bound, type=date.fromisoformat, help=f"the {bound} trade date")
    for bound in ("first", "last")
)

COMMANDS = (
    Command(
        publish_ticks,
        (DATA_OPTION, _TOPIC_OPTION, _POLLED_TICKERS_OPTION, _RECORD_OPTION),
    ),
    Command(
        ingest_companies, (*LAKE_OPTIONS, DATA_OPTION, TICKERS_OPTION, RUN_TIME_OPTION)
    ),
    Command(
        load_stage,
        (
            option("folder", help="the stage"),
            *LAKE_OPTIONS,
            _LOAD_TIME_OPTION,
            _SINCE_DATE_OPTION,
        ),
    ),
    Command(
        refresh_staging,
        (
            option("table", choices=STAGING_TABLES),
            *LAKE_OPTIONS,
            FULL_REFRESH_OPTION,
            _STRICT_OPTION,
        ),
    ),
    Command(build, (*LAKE_OPTIONS, FULL_REFRESH_OPTION)),
    Command(check, (*LAKE_OPTIONS, _KEEP_FAILURES_OPTION, _CHECKS_OPTION)),
    Command(daily_run, (*LAKE_OPTIONS, DATA_OPTION, TICKERS_OPTION, RUN_TIME_OPTION)),
    Command(refresh_fact, LAKE_OPTIONS),
    Command(publish_history, LAKE_OPTIONS),
    Command(restate, (*_DATE_RANGE_OPTIONS, *LAKE_OPTIONS)),
    Command(recover_skipped, (*LAKE_OPTIONS, _SINCE_TIME_OPTION)),
    Command(backfill, (*LAKE_OPTIONS, DATA_OPTION, TICKERS_OPTION)),
    Command(compact, (*LAKE_OPTIONS, _BEFORE_OPTION)),
    Command(reroute, LAKE_OPTIONS),
)
