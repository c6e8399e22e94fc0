"""Plain Parquet tables that support overwrites and upserts by a single writer at a time."""

import dataclasses
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tapewright.operators.joins import bloom_semi_join, bloom_anti_join
from tapewright.operators.merge import (
    high_water_mark,
    merge_by_key,
    filter_newer_than,
    anti_join_by_key,
)
from tapewright.sources.days import (
    DAY_COLUMN,
    Days,
    day_partition_name,
    collect_distinct_days,
    list_day_partitions,
    with_day_partition,
)
from tapewright.sources.folders import (
    SUCCESS_MARKER,
    Folder,
    OwnedFolder,
    empty_dataframe,
    marking_writer,
    unique_name,
)

logger = logging.getLogger(__name__)

# A merge spanning up to this many day partitions still writes reasonably sized files, so it can skip a shuffle.
FEW_DAYS_THRESHOLD = 7


@dataclasses.dataclass(frozen=True, eq=False)
class Table:
    """A directory of Parquet files with a declared schema and, for upserts, a ``key``.

    If the column expression ``day`` is set, the table is partitioned by it and a change rewrites only the
    affected partitions. A row's key must determine its day. Rows are shuffled by day before writing;
    disable ``rebalanced`` if the input is already distributed that way.
    """

    folder: Folder
    schema: str
    key: Sequence[str] = ()
    day: Column | None = None
    rebalanced: bool = True

    def exists(self) -> bool:
        """Return whether the table's first write has completed."""
        return self.folder.is_finished()

    def days(self) -> list[date | None]:
        """Return the dates of the existing partitions."""
        return list_day_partitions(self.folder)

    def days_of(self, df: DataFrame) -> Days | None:
        """Return the distinct partition dates of ``df``, or None if the table is unpartitioned."""
        return None if self.day is None else collect_distinct_days(df, self.day)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, optionally limited to ``days``. Return an empty DataFrame if it does not exist."""
        if not self.exists():
            return empty_dataframe(self.folder.spark, self.schema)
        if days is None:
            return self._scan(self.folder).drop(DAY_COLUMN)
        return self.folder.read_parquet(self.schema, self._day_folders(days))

    def published(self) -> DataFrame:
        """Read the table, raising if it is missing so that reports and checks do not treat it as empty."""
        if not self.exists():
            raise FileNotFoundError(f"{self.folder.path} has not been published")
        return self.read()

    def high_water_mark(self, column: str) -> datetime | None:
        """Return the maximum timestamp in ``column``, or None if there is none.

        It is almost always in the latest partition. Filtering on that partition's maximum lets Spark skip
        the rest of the table using Parquet statistics.
        """
        last_day = max(filter(None, self.days()), default=None)
        last_day_max = (
            high_water_mark(self.read([last_day]), column) if last_day else None
        )
        return (
            high_water_mark(
                filter_newer_than(self.read(), column, last_day_max), column
            )
            or last_day_max
        )

    def overwrite(self, df: DataFrame, days: Days | None = None) -> None:
        """Overwrite the whole table or, if ``days`` is given, those partitions and any others present in ``df``.

        Spark swaps partitions one at a time, so an interruption can leave some new, some old and one missing.
        Use this for data that a rerun can rebuild from other tables. Otherwise use ``replace``.
        """
        self.recover()
        write_id = unique_name("overwrite")
        self._flag(days, write_id)
        self._swap_in(self._filed(df), write_id)

    def replace(self, df: DataFrame, days: Days | None = None) -> None:
        """Perform an all-or-nothing ``overwrite``. ``df`` may be derived from the table itself.

        The data is first fully staged next to the table, so ``recover`` can retry an interrupted copy.
        """
        self.recover()
        if not self.exists():
            self.overwrite(df)
            return
        staging_dir = OwnedFolder(self._drafts, "draft")
        self._flag(days, staging_dir.name)
        self._writer(self._filed(df)).parquet((staging_dir / "rows").path)
        self._publish(staging_dir)
        # Delete the data first, so a partial cleanup cannot leave it without the marker that prevents republishing.
        staging_dir.remove("rows")
        staging_dir.remove()

    def upsert(
        self,
        updates: DataFrame,
        order_by: Sequence[str] = (),
        deleting: DataFrame | None = None,
    ) -> Days | None:
        """Delete the keys in ``deleting``, apply ``updates`` with ``merge_by_key`` and return the affected days.

        The input DataFrames are evaluated more than once, so they should be backed by cached or materialized data.
        """
        self.recover()
        changes = (
            updates
            if deleting is None
            else updates.unionByName(deleting, allowMissingColumns=True)
        )
        days = self.days_of(changes)
        if self.exists() and (changes.isEmpty() if days is None else not days):
            return days

        def apply_changes(target: DataFrame) -> DataFrame:
            retained = (
                target
                if deleting is None
                else anti_join_by_key(target, deleting, self.key)
            )
            return merge_by_key(
                retained, updates.select(retained.columns), self.key, order_by
            )

        existing = self.read(days)
        spans_many_days = len(days or ()) > FEW_DAYS_THRESHOLD
        if spans_many_days and not order_by:
            # A few late rows can affect every partition. Existing rows that cannot match a changed key are already
            # read by partition, so they go straight to the writer and skip the merge and rebalance shuffles.
            keys = changes.select(
                *(col(name).cast(existing.schema[name].dataType) for name in self.key)
            )
            merged = with_day_partition(
                apply_changes(bloom_semi_join(existing, keys, *self.key)),
                self.day,
                rebalanced=True,
            ).drop(DAY_COLUMN)
            unchanged = bloom_anti_join(existing, keys, *self.key)
            dataclasses.replace(self, rebalanced=False).replace(
                unchanged.unionByName(merged), days
            )
        else:
            dataclasses.replace(self, rebalanced=spans_many_days).replace(
                apply_changes(existing), days
            )
        return days

    def recover(self) -> None:
        """Complete a ``replace`` that was interrupted mid-copy. Jobs call this before building on the table."""
        for name in self._drafts.holding(f"rows/{SUCCESS_MARKER}"):
            if not (self._drafts / name / "published").exists():
                self._publish(self._drafts / name)

    @property
    def _drafts(self) -> Folder:
        return Folder(self.folder.spark, f"{self.folder.path.rstrip('/')}.drafts")

    def _publish(self, staging_dir: Folder) -> None:
        self._swap_in(self._scan(staging_dir / "rows"), staging_dir.name)
        (staging_dir / "published").create()

    def _flag(self, days: Days | None, write_id: str) -> None:
        """Add a hidden marker to each partition to be replaced. Overwriting the partition removes it."""
        for name in self._day_folders(days):
            (self.folder / name / f"_{write_id}").create()

    def _swap_in(self, df: DataFrame, write_id: str) -> None:
        self._writer(df, dynamic=self.exists()).parquet(self.folder.path)
        for name in self.folder.holding(f"_{write_id}"):
            (self.folder / name).write_no_rows(self.schema)
        logger.info("Wrote %s", self.folder.path)

    def _filed(self, df: DataFrame) -> DataFrame:
        df = df.to(StructType.fromDDL(self.schema))
        return (
            df
            if self.day is None
            else with_day_partition(df, self.day, self.rebalanced)
        )

    def _writer(self, df: DataFrame, dynamic: bool = False) -> DataFrameWriter:
        return (
            marking_writer(df)
            if self.day is None
            else marking_writer(df, dynamic).partitionBy(DAY_COLUMN)
        )

    def _scan(self, folder: Folder) -> DataFrame:
        schema = (
            self.schema if self.day is None else f"{self.schema}, {DAY_COLUMN} date"
        )
        return folder.spark.read.schema(schema).parquet(folder.path)

    def _day_folders(self, days: Days | None) -> list[str]:
        return [
            day_partition_name(day)
            for day in self.days()
            if days is None or day in days
        ]
