"""Append-only Parquet tables with idempotent loads that can be retried after an interruption."""

import logging
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from tapewright.functions.times import utc_date
from tapewright.operators.merge import filter_newer_than
from tapewright.sources.datasets import RAW_SCHEMA
from tapewright.sources.days import (
    DAY_PARTITION_GLOB,
    DAY_COLUMN,
    Days,
    day_partition_name,
    list_day_partitions,
    with_day_partition,
)
from tapewright.sources.folders import SUCCESS_MARKER, Folder, marking_writer
from tapewright.sources.topics import ParquetFeed

logger = logging.getLogger(__name__)

# Spark readers ignore names that start with an underscore.
PENDING_LOADS = "_pending"
FINISHED_LOADS = "_loads"


@dataclass(frozen=True, eq=False)
class AppendLog:
    """An append-only table partitioned by ``day``. Each file name is prefixed with its load ID.

    A load is staged in a hidden directory and then moved into place. Once fully written it is immutable, so a retry
    with the same ID never loses, duplicates or changes rows. Readers list only the partitions they request.
    With ``rebalanced``, rows are shuffled by day before writing. A rewritten copy of a log keeps using the
    record of committed loads in its ``original``.
    """

    folder: Folder
    schema: str
    day: Column
    rebalanced: bool = False
    original: Folder | None = None

    def append(self, df: DataFrame, load_id: str) -> None:
        """Conform ``df`` to the schema and append it, unless already committed. Missing columns become null."""
        if self.has(load_id):
            return
        if not (self._pending / load_id).is_finished():
            output_df = with_day_partition(
                df.to(StructType.fromDDL(self.schema)), self.day, self.rebalanced
            )
            marking_writer(output_df).partitionBy(DAY_COLUMN).parquet(
                (self._pending / load_id).path
            )
        self._move_in(load_id)

    def recover(self) -> None:
        """Commit any loads that were interrupted after being fully staged."""
        for load_id in self._pending.holding(SUCCESS_MARKER):
            self._move_in(load_id)

    def has(self, load_id: str) -> bool:
        """Return whether a load has been committed."""
        return (self._finished / load_id).exists()

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads."""
        return self._finished.glob("*")

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the committed loads, optionally limited to ``days``."""
        partitions = [
            day_partition_name(day)
            for day in list_day_partitions(self.folder)
            if days is None or day in days
        ]
        # A load being committed may be only partly visible, so check both before and after Spark lists the files.
        pending_loads = self._pending.glob("*")
        df = self.folder.read_parquet(self.schema, partitions)
        if partitions and (pending_loads := pending_loads + self._pending.glob("*")):
            return df.filter(
                ~substring_index("_metadata.file_name", ".part-", 1).isin(pending_loads)
            )
        return df

    def read_stream(self) -> DataFrame:
        """Stream loads as they arrive. Each row is read once, and only after it is final."""
        self.folder.create()
        return ParquetFeed(self.folder.path, self.schema).read_stream(self.folder.spark)

    @property
    def _pending(self) -> Folder:
        return self.folder / PENDING_LOADS

    @property
    def _finished(self) -> Folder:
        return (self.original or self.folder) / FINISHED_LOADS

    def _move_in(self, load_id: str) -> None:
        staging_dir = self._pending / load_id
        # Loads share the day partitions, as a directory per load would cost every reader an extra listing per load.
        for path in staging_dir.glob(f"{DAY_PARTITION_GLOB}/part-*"):
            (staging_dir / path).move_to(
                self.folder / path.replace("/", f"/{load_id}.")
            )
        staging_dir.move_to(self._finished / load_id)
        logger.info("Appended %s to %s", load_id, self.folder.path)


@dataclass(frozen=True, eq=False)
class RawLog(AppendLog):
    """The raw log of one feed, partitioned by the UTC date of ``ingestion_time``.

    ``archive`` holds older rows stored elsewhere. Batch jobs read them in place.
    """

    schema: str = RAW_SCHEMA
    day: Column = field(default_factory=lambda: utc_date("ingestion_time"))
    archive: DataFrame | None = None

    def read(self, days: Days | None = None) -> DataFrame:
        df = self._with_archive(super().read(days))
        return df if days is None else df.filter(self.day.isin(list(days)))

    def between(self, after: datetime | None, before: datetime | None) -> DataFrame:
        """Return the rows ingested strictly between two timestamps. None leaves that end unbounded."""
        start_date = after.astimezone(UTC).date() if after else date.min
        end_date = before.astimezone(UTC).date() if before else date.max
        days = {
            day
            for day in list_day_partitions(self.folder)
            if day is None or start_date <= day <= end_date
        }
        df = filter_newer_than(
            self._with_archive(super().read(days)), "ingestion_time", after
        )
        return df if before is None else df.filter(col("ingestion_time") < before)

    def _with_archive(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.archive is None
            else df.unionByName(self.archive, allowMissingColumns=True)
        )
