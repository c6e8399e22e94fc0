"""Data lake layout: the layers, tables and schemas under a single root path."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_parse_json

from tapewright.functions.times import utc_date
from tapewright.models.prices import trade_date
from tapewright.sources import datasets
from tapewright.sources.datasets import RAW_SCHEMA
from tapewright.sources.folders import GLOB_CHARACTERS, Folder
from tapewright.sources.logs import AppendLog, RawLog
from tapewright.sources.scratch import create_scratch_folder
from tapewright.sources.tables import Table

MEASURES_SCHEMA = "close_price double, open_price double, high_price double, low_price double, volume bigint"
PRICE_STAGING_SCHEMA = f"ticker string, {MEASURES_SCHEMA}, trade_timestamp timestamp_ntz, ingestion_time timestamp, transaction_id string"
COMPANY_SCHEMA = (
    "ticker string, company_name string, sector string, industry string, market_cap bigint, "
    "currency string, website string"
)
FACT_SCHEMA = "transaction_id string, company_pk string, ticker string, close_price double, trade_timestamp timestamp_ntz"
HISTORY_SCHEMA = (
    "ticker string, version_no int, company_name string, sector string, industry string, currency string, "
    "website string, valid_from timestamp, valid_to timestamp, snapshots bigint"
)
TOPIC_OFFSET_SCHEMA = "message_offset bigint, topic_partition int"

# Marker names that record the state of a rewritten copy of the raw logs.
_IN_USE = "in_use"
_HOLDS_ARCHIVE = "holds_archive"


@dataclass(frozen=True)
class Lake:
    """Provides access to the tables under ``root``. Each layer is a folder, created along with its first table.

    ``archive`` is a data folder whose two raw logs are read as the initial history of this lake's raw logs.
    ``staging_layer`` and ``analytics_layer`` override those layers' names, for example to test a change.
    """

    spark: SparkSession
    root: str
    archive: str | None = None
    staging_layer: str | None = None
    analytics_layer: str | None = None

    def __post_init__(self) -> None:
        # Spark treats glob characters literally on write, but expands them as a pattern on read.
        if GLOB_CHARACTERS & set(
            f"{self.root}{self.staging_layer}{self.analytics_layer}"
        ):
            raise ValueError(
                f"The path of a lake cannot hold any of {' '.join(sorted(GLOB_CHARACTERS))}"
            )

    def layer(self, default: str, override: str | None = None) -> Folder:
        """Return a layer's folder, named ``override`` (trimmed, with no prefix added) if set, otherwise ``default``."""
        return Folder(self.spark, self.root) / ((override or "").strip() or default)

    @property
    def staging(self) -> Folder:
        return self.layer("staging", self.staging_layer)

    @property
    def analytics(self) -> Folder:
        return self.layer("analytics", self.analytics_layer)

    @property
    def live(self) -> Folder:
        """The layer for tables maintained by streaming queries."""
        return self.layer("live")

    @property
    def quarantine(self) -> Folder:
        """The layer for rejected records, stored with their original text."""
        return self.layer("quarantine")

    @property
    def company_stage(self) -> Folder:
        """The stage for compressed files of company envelopes. Not used for ticks."""
        return self.layer("stage") / "companies"

    def checkpoint(self, stream_name: str) -> Folder:
        """Return the checkpoint location that a stream resumes from."""
        return self.layer("checkpoints") / stream_name

    @property
    def raw_prices(self) -> RawLog:
        """The raw log of all ingested ticks. Streamed ticks include their topic partition and offset."""
        return self._raw_log(
            datasets.PRICE_LOG,
            f"{RAW_SCHEMA}, {TOPIC_OFFSET_SCHEMA}",
            datasets.price_log,
        )

    @property
    def raw_companies(self) -> RawLog:
        """The raw log of all loaded company envelopes."""
        return self._raw_log(datasets.COMPANY_LOG, RAW_SCHEMA, datasets.company_log)

    @contextmanager
    def rewriting_logs(self) -> Iterator["Lake"]:
        """Yield an empty lake whose raw logs replace this lake's when the ``with`` block completes.

        Logs that are not rewritten are unchanged. A rewritten log must contain the full contents of the log it
        replaces, including its archive. Old files, checkpoints and load history are all retained.
        """
        original_logs = self.raw_prices, self.raw_companies
        for log in original_logs:
            log.recover()
        row_counts = [log.read().count() for log in original_logs]
        rewrite_folder = (
            self._rewrites
            / f"{max(map(int, self._rewrites.glob('*')), default=0) + 1:08d}"
        )
        yield Lake(self.spark, rewrite_folder.path)
        if row_counts != [log.read().count() for log in original_logs]:
            raise RuntimeError(
                "A raw log grew while it was rewritten. Stop its loaders and run this again."
            )
        if self.archive:
            (rewrite_folder / _HOLDS_ARCHIVE).create()
        (rewrite_folder / _IN_USE).create()

    @property
    def load_plans(self) -> Folder:
        """The folder of load plans, each listing a load's staged files and ingestion times. Retries reuse the plan."""
        return self.layer("raw") / "load_plans"

    @property
    def loaded_files(self) -> AppendLog:
        """The load history, with one row per staged file loaded. Used to prevent duplicate loads."""
        schema = (
            "file_id bigint, file_name string, put_at timestamp, price_rows bigint, company_rows bigint, "
            "rejected_rows bigint"
        )
        return AppendLog(self.layer("raw") / "loaded_files", schema, utc_date("put_at"))

    @property
    def price_staging(self) -> Table:
        """The typed staging table with the latest version of each bar."""
        return Table(
            self.staging / "stg_stock_prices",
            PRICE_STAGING_SCHEMA,
            ["transaction_id"],
            trade_date(),
        )

    @property
    def company_staging(self) -> Table:
        """The typed staging table with the latest company snapshot for each ticker."""
        return Table(
            self.staging / "stg_company_info",
            f"{COMPANY_SCHEMA}, ingestion_time timestamp",
            ["ticker"],
        )

    @property
    def dimension(self) -> Table:
        """The company dimension, with each ticker's surrogate key and current attributes."""
        return Table(
            self.analytics / "dim_company",
            f"company_pk string, {COMPANY_SCHEMA}",
            ["company_pk"],
        )

    @property
    def fact(self) -> Table:
        """The price fact table, with each bar's close price and company foreign key."""
        return Table(
            self.analytics / "fact_stock_prices",
            FACT_SCHEMA,
            ["transaction_id"],
            trade_date(),
        )

    @property
    def company_history(self) -> Table:
        """The SCD Type 2 history of company attributes, with a validity period for each version."""
        return Table(
            self.analytics / "company_history", HISTORY_SCHEMA, ["ticker", "version_no"]
        )

    def rejected_messages(self, name: str = "tick_messages") -> AppendLog:
        """Return the quarantine log for a stream's rejected messages. Each stream has its own log."""
        schema = (
            f"{TOPIC_OFFSET_SCHEMA}, sent_at timestamp, reason string, payload string"
        )
        return AppendLog(
            self.quarantine / name, schema, utc_date("sent_at"), rebalanced=True
        )

    @property
    def rejected_lines(self) -> AppendLog:
        """The quarantine log for staged lines that are not valid JSON objects."""
        schema = "file_id bigint, file_name string, put_at timestamp, reason string, line_text string"
        return AppendLog(
            self.quarantine / "staged_lines",
            schema,
            utc_date("put_at"),
            rebalanced=True,
        )

    @property
    def failed_fetches(self) -> AppendLog:
        """The quarantine log for company fetches that did not return a valid JSON object."""
        schema = "ticker string, fetched_at timestamp, reason string, info_json string"
        return AppendLog(
            self.quarantine / "company_docs",
            schema,
            utc_date("fetched_at"),
            rebalanced=True,
        )

    @property
    def rejected_ticks(self) -> Table:
        """The quarantine table for raw ticks that cannot be parsed into the staging schema."""
        return self._rejected_raw_rows(datasets.PRICE_LOG)

    @property
    def rejected_companies(self) -> Table:
        """The quarantine table for raw company envelopes that cannot be parsed into the staging schema."""
        return self._rejected_raw_rows(datasets.COMPANY_LOG)

    @property
    def failing_fact_rows(self) -> Table:
        """The most recently stored set of fact rows that failed a data quality check."""
        return Table(
            self.quarantine / "fact_stock_prices",
            f"column_name string, check_name string, {FACT_SCHEMA}",
        )

    def tables(self) -> dict[str, Table]:
        """Return the staging and mart tables, keyed by folder name."""
        tables = (
            self.price_staging,
            self.company_staging,
            self.dimension,
            self.fact,
            self.company_history,
        )
        return {table.folder.name: table for table in tables}

    def register_views(self) -> None:
        """Register snapshots of the raw logs, staging tables and marts as temp views named after their folders.

        Raw documents are exposed as variants, so queries can access fields with ``record_content:ticker::string``.
        """
        for log in (self.raw_prices, self.raw_companies):
            documents = log.read().withColumn(
                "record_content", try_parse_json("record_content")
            )
            documents.createOrReplaceTempView(log.folder.name)
        for name, table in self.tables().items():
            if table.exists():
                table.read().createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)

    @property
    def _rewrites(self) -> Folder:
        return self.layer("rewrites")

    def _raw_log(
        self,
        name: str,
        schema: str,
        read_archive: Callable[[SparkSession, str], DataFrame],
    ) -> RawLog:
        original_folder = self.layer("raw") / name
        versions = sorted(
            set(self._rewrites.holding(_IN_USE))
            & set(self._rewrites.holding(f"raw/{name}"))
        )
        folder = (
            self._rewrites / versions[-1] / "raw" / name
            if versions
            else original_folder
        )
        needs_archive = self.archive and not set(versions) & set(
            self._rewrites.holding(_HOLDS_ARCHIVE)
        )
        archive = read_archive(self.spark, self.archive) if needs_archive else None
        return RawLog(folder, schema, original=original_folder, archive=archive)

    def _rejected_raw_rows(self, name: str) -> Table:
        return Table(
            self.quarantine / name,
            f"{RAW_SCHEMA}, reason string",
            day=utc_date("ingestion_time"),
        )


def create_temp_lake(spark: SparkSession, archive: str | None = None) -> Lake:
    """Create an empty temporary lake that exists for the lifetime of the application."""
    return Lake(spark, create_scratch_folder(spark, "lake").path, archive)
