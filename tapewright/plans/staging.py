"""Full and incremental refresh of the two staging tables from the raw logs."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    rank,
    when,
    xxhash64,
)

from tapewright.lake import Lake
from tapewright.models import companies, prices
from tapewright.operators.rows import (
    fail_on_bad_records,
    keep_if_rejected,
    split_bad_records,
)
from tapewright.plans.merging import merge_into
from tapewright.session import short_scan_tasks
from tapewright.sources.folders import Folder
from tapewright.sources.logs import RawLog
from tapewright.sources.scratch import cached, materialize
from tapewright.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Staging:
    """A staging table and its source log.

    ``screen`` parses and validates raw rows, adding the ``typed`` columns. Rows are deduplicated by ``identity``,
    keeping the greatest by ``order``, and stored with the ``derived`` columns.
    """

    log: RawLog
    table: Table
    rejects: Table
    screen: Callable[[DataFrame], DataFrame]
    typed: Sequence[str]
    identity: Sequence[Column]
    order: Sequence[str]
    derived: Sequence[Column] = ()

    def refresh(
        self, full: bool = False, before: datetime | None = None, strict: bool = False
    ) -> None:
        """Refresh the table from the raw log.

        Only raw rows strictly later than the table's latest ``ingestion_time`` are read. They are upserted
        by key, replacing the entire stored row. The full log is read if the table is missing or empty, or with
        ``full``, which also drops the stored rows. Rows ingested at or after ``before`` are left for a later run.
        Invalid rows are quarantined, and with ``strict`` they also fail the run before the table is modified.
        """
        watermark = None if full else self.mark()
        with self._arrivals(watermark, before, strict) as latest:
            if full or not self.table.exists():
                self.table.replace(latest)
            else:
                self.table.upsert(latest)
        if full or before is None:
            self._release_mark()

    def refresh_with_changes(self) -> DataFrame:
        """Run an incremental refresh and return the rows written, with their ``merge_action``."""
        with self._arrivals(self.mark()) as latest:
            changes = merge_into(self.table, latest)
        self._release_mark()
        return changes

    def flatten(self, strict: bool = False) -> DataFrame:
        """Return all valid log rows, typed but not deduplicated. Invalid rows are quarantined, or fail a strict run."""
        return self._usable(materialize(self._screened(None, None)), None, strict)

    def mark(self) -> datetime | None:
        """Return the high-water mark: the pinned value if there is one, else the table's latest ``ingestion_time``."""
        self.table.recover()
        if self._holds_mark():
            return self._held_mark.high_water_mark("mark")
        return (
            self.table.high_water_mark("ingestion_time")
            if self.table.exists()
            else None
        )

    def hold_mark(self) -> None:
        """Pin the high-water mark until the next refresh. Repair jobs call this before writing newer rows."""
        if not self._holds_mark():
            watermark = lit(self.mark()).cast("timestamp").alias("mark")
            self._held_mark.overwrite(
                self.table.folder.spark.range(0, 1, numPartitions=1).select(watermark)
            )

    @property
    def _held_mark(self) -> Table:
        return Table(
            Folder(self.table.folder.spark, f"{self.table.folder.path}.mark"),
            "mark timestamp",
        )

    def _holds_mark(self) -> bool:
        return self._held_mark.exists() and not self._held_mark.read().isEmpty()

    def _release_mark(self) -> None:
        if self._holds_mark():
            self._held_mark.folder.write_no_rows(self._held_mark.schema)

    @contextmanager
    def _arrivals(
        self,
        watermark: datetime | None,
        before: datetime | None = None,
        strict: bool = False,
    ) -> Iterator[DataFrame]:
        """Yield the latest valid row for each key ingested after the high-water mark.

        Rejected rows go through the same shuffle, so the JSON is parsed once and only the result is cached.
        """
        logger.info(
            "Reading %s %s",
            self.log.folder.name,
            f"beyond {watermark}" if watermark else "from its start",
        )
        with cached(
            self._without_losers(self._screened(watermark, before))
        ) as deduped_df:
            with short_scan_tasks(deduped_df.sparkSession):
                valid_df = self._usable(deduped_df, watermark, strict)
            yield valid_df.select("*", *self.derived)

    def _without_losers(self, df: DataFrame) -> DataFrame:
        # Only rejected rows keep their raw content, so each is ranked only against its own duplicates. Those all tie
        # and are retained, while a unique ID breaks ties between valid rows so that just one is kept.
        is_valid = col("reason").isNull()
        reject_hash = when(~is_valid, xxhash64("record_content", "ingestion_time"))
        keys = {
            f"key_{index}": column
            for index, column in enumerate([*self.identity, reject_hash])
        }
        keyed_df = df.withColumns(keys).withColumn(
            "serial", when(is_valid, monotonically_increasing_id())
        )
        window = Window.partitionBy(*keys).orderBy(
            *map(desc_nulls_last, self.order), "serial"
        )
        return (
            keyed_df.withColumn("place", rank().over(window))
            .filter(col("place") == 1)
            .select(df.columns)
        )

    def _screened(
        self, watermark: datetime | None, before: datetime | None
    ) -> DataFrame:
        return self.screen(self.log.between(watermark, before)).select(
            *self.typed, "reason", keep_if_rejected("record_content")
        )

    def _usable(
        self, df: DataFrame, watermark: datetime | None, strict: bool
    ) -> DataFrame:
        valid_df, rejected_df = split_bad_records(df)
        # Quarantine first: once the table is updated, a retry would skip these rows due to the new high-water mark.
        self._quarantine(rejected_df, watermark)
        return (
            fail_on_bad_records(df, "record_content") if strict else valid_df
        ).select(*self.typed)

    def _quarantine(self, rejected_df: DataFrame, watermark: datetime | None) -> None:
        if watermark is None:
            self.rejects.overwrite(rejected_df)
        elif not rejected_df.isEmpty():
            self.rejects.recover()
            # Rejected rows do not advance the high-water mark, so those after it are reread and replace earlier copies.
            retained_df = self.rejects.read([watermark.date()]).filter(
                col("ingestion_time") <= watermark
            )
            self.rejects.replace(
                retained_df.unionByName(rejected_df.select(retained_df.columns)),
                [watermark.date()],
            )


def price_staging(lake: Lake) -> Staging:
    """Build the staging step that transforms the lake's raw ticks into bars."""
    return Staging(
        log=lake.raw_prices,
        table=lake.price_staging,
        rejects=lake.rejected_ticks,
        screen=prices.screen_ticks,
        typed=prices.TICK_COLUMNS,
        identity=prices.bar_key_columns(),
        order=prices.VERSION_ORDER,
        derived=[prices.transaction_id()],
    )


def company_staging(lake: Lake) -> Staging:
    """Build the staging step that transforms the lake's raw envelopes into current company records."""
    return Staging(
        log=lake.raw_companies,
        table=lake.company_staging,
        rejects=lake.rejected_companies,
        screen=companies.screen_companies,
        typed=companies.SNAPSHOT_COLUMNS,
        identity=[col("ticker")],
        order=companies.SNAPSHOT_ORDER,
    )
