"""Merge-on-read tables for streaming upserts, whose cost scales with batch size rather than table size."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    try_multiply,
    unix_seconds,
)
from pyspark.sql.types import StructType

from tapewright.functions.times import MINUTE, to_micros, shift_timestamp, utc_date
from tapewright.operators.joins import bloom_semi_join
from tapewright.operators.rows import latest_per_key
from tapewright.sources.days import Days
from tapewright.sources.folders import SUCCESS_MARKER, Folder, marking_writer
from tapewright.sources.tables import Table

FOLD_EVERY = 32
# Files are sorted by periods of this length, so lookups can skip row groups using Parquet statistics.
PERIOD = 5 * MINUTE

_NULL_PERIOD = -(2**63)
_NO_DELAY = timedelta(0)


@dataclasses.dataclass(frozen=True, eq=False)
class LiveTable:
    """A merge-on-read table in which the current row for each ``key`` is the one with the highest ``version``.

    Each batch writes only its own rows to one of ``FOLD_EVERY`` round-robin delta directories, and readers
    deduplicate by key. Before the first directory is reused, all deltas are compacted into day partitions. A row
    present in both places is harmless, so no cleanup or manifest is needed.

    Rows are partitioned by the timestamp ``time``, if they have one. It may increase between versions but must never
    decrease. A row with ``is_deleted`` set is a tombstone for its key, and overrides a row of the same version.
    """

    folder: Folder
    schema: str
    key: Sequence[str]
    version: Sequence[str]
    time: Column = dataclasses.field(
        default_factory=lambda: lit(None).cast("timestamp")
    )
    own_turn: str | None = None

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return bool(self._recent.holding(SUCCESS_MARKER))

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        return self._current(self._stored())

    def since(self, start: datetime) -> DataFrame:
        """Return the current rows whose time is at or after ``start``."""
        days = [
            day
            for day in self._folded.days()
            if day and day >= start.astimezone(UTC).date()
        ]
        return self._current(self._stored(days).filter(self.time >= start))

    def near(
        self,
        df: DataFrame,
        on: Sequence[str],
        time: Column | None = None,
        reach: timedelta = _NO_DELAY,
    ) -> DataFrame:
        """Return the current rows matching ``df`` by period and the ``on`` columns, with a few false positives.

        Only the periods from each row's ``time`` (by default the table's own) to ``time + reach`` are read.
        The table's key must include the ``on`` columns and determine the time.
        """
        time = self.time if time is None else time
        periods = sequence(_period(time), _period(shift_timestamp(time, reach)))
        lookup_keys = df.select(*on, explode(periods).alias("period"))
        day_by_period = dict(lookup_keys.select("period", _day()).distinct().collect())
        stored = self._stored(set(day_by_period.values())).filter(
            col("period").isin(list(day_by_period))
        )
        return self._current(
            bloom_semi_join(stored, lookup_keys, *on, "period") if on else stored
        )

    def before(self, batch: Batch) -> LiveTable:
        """Return a writable view of the table as it was before ``batch``. A replayed batch sees the same rows."""
        slot = batch.number % FOLD_EVERY
        compaction_marker = self.folder / "folds" / batch.load
        if slot == 0 and not compaction_marker.exists():
            self._fold()
            compaction_marker.create()
        return dataclasses.replace(self, own_turn=str(slot))

    def upsert(self, df: DataFrame) -> None:
        """Write the batch's latest rows by key. Call once per batch, on the result of ``before``."""
        updates = df.withColumn("period", _period(self.time)).to(
            StructType.fromDDL(self._folded.schema)
        )
        if self.version:
            latest = latest_per_key(updates, self._folded.key, self._order)
        else:
            # There are no versions to compare and readers deduplicate, so ranking is not worth a shuffle.
            latest = updates.sortWithinPartitions("period")
        marking_writer(latest).parquet((self._recent / self.own_turn).path)

    @property
    def _recent(self) -> Folder:
        return self.folder / "recent"

    @property
    def _folded(self) -> Table:
        schema = f"{self.schema}, is_deleted boolean, period bigint"
        return Table(self.folder / "folded", schema, ["period", *self.key], _day())

    @property
    def _order(self) -> list[str]:
        return [*self.version, "is_deleted"]

    def _recent_rows(self) -> DataFrame:
        slots = [
            slot
            for slot in self._recent.holding(SUCCESS_MARKER)
            if slot != self.own_turn
        ]
        return self._recent.read_parquet(self._folded.schema, slots)

    def _stored(self, days: Days | None = None) -> DataFrame:
        return self._folded.read(days).unionByName(self._recent_rows())

    def _current(self, stored: DataFrame) -> DataFrame:
        latest = latest_per_key(stored, self.key, self._order)
        return latest.filter("is_deleted IS NOT TRUE").drop("is_deleted", "period")

    def _fold(self) -> None:
        if self.exists():
            self._folded.recover()
            days = self._folded.days_of(self._recent_rows())
            latest = latest_per_key(self._stored(days), self.key, self._order)
            sorted_df = latest.hint("rebalance", "period").sortWithinPartitions(
                _day(), "period"
            )
            dataclasses.replace(self._folded, rebalanced=False).replace(sorted_df, days)


@dataclasses.dataclass(frozen=True)
class Batch:
    """The identifier of a stream's micro-batch, stable when the batch is replayed after a restart."""

    stream: str
    number: int

    @property
    def load(self) -> str:
        """A load ID that is unique across all batches and streams."""
        return f"{self.stream}-{self.number:010d}"


def _period(time: Column) -> Column:
    return coalesce(
        floor(unix_seconds(time) / PERIOD.total_seconds()), lit(_NULL_PERIOD)
    )


def _day() -> Column:
    return utc_date(timestamp_micros(try_multiply("period", lit(to_micros(PERIOD)))))
