"""Replay archived rows through a streaming job, to rebuild its tables or to test it."""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from tapewright.operators.sizing import get_scan_bytes
from tapewright.sources.folders import Folder
from tapewright.sources.scratch import create_scratch_folder
from tapewright.sources.topics import ParquetFeed

MIN_PARTS = 3
# Each micro-batch is cached during processing, so large archives are split into parts of about this size on disk.
PART_BYTES = 256 * 2**30
# By default a file stream skips files over a week older than the newest it has seen. This is Spark's maximum duration.
UNLIMITED_FILE_AGE = f"{2**63 - 1}ms"


class Archive:
    """A copy of a DataFrame, range-partitioned on ``order_by`` into similar-sized parts that are streamed once released."""

    def __init__(self, df: DataFrame, order_by: str, parts: int | None = None):
        self.parts = parts or max(MIN_PARTS, get_scan_bytes(df) // PART_BYTES)
        self._schema = df.schema.toDDL()
        self._folder = create_scratch_folder(df.sparkSession, "replay")
        sort_key = col(order_by).cast("long")
        percentiles = [
            (part_index + 1) / self.parts for part_index in range(self.parts)
        ]
        (upper_bounds,) = df.agg(
            percentile_approx(sort_key, percentiles, 100 * self.parts)
        ).first()
        boundaries = lit((upper_bounds or [])[:-1]).cast("array<long>")
        part_index = size(F.filter(boundaries, lambda boundary: sort_key > boundary))
        df.withColumn("part", part_index).write.partitionBy("part").parquet(
            (self._folder / "held").path
        )
        (self._folder / "released").create()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads parts as they are released."""
        return ParquetFeed((self._folder / "released").path, self._schema).read_stream(
            self._folder.spark
        )

    def release(self, part_index: int) -> None:
        """Make all files of one part visible to the stream at once."""
        if (staged_folder := self._folder / f"held/part={part_index}").exists():
            staged_folder.move_to(self._folder / f"released/{part_index}")


class FileArchive:
    """A folder of Parquet files streamed in place, in no guaranteed order. One file is released first, then the rest."""

    parts = 2

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._schema = schema
        self._released = None
        source_df = folder.spark.read.schema(schema).parquet(folder.path)
        self._files = source_df._jdf.inputFiles()
        self._batches = max(MIN_PARTS, get_scan_bytes(source_df) // PART_BYTES)

    def fills_its_batches(self) -> bool:
        """Return whether there is at least one file per micro-batch. A stream never splits a file across batches."""
        return len(self._files) >= self._batches

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the files released so far, regardless of their age."""
        reader = self._folder.spark.readStream.option(
            "maxFilesPerTrigger", len(self._files) // self._batches
        )
        reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
        return reader.schema(self._schema).parquet(
            self._folder.path, pathGlobFilter=self._released
        )

    def release(self, part_index: int) -> None:
        first_filename = unquote(self._files[0].rpartition("/")[2])
        self._released = "*" if part_index else re.sub(r"[^\w.-]", "?", first_filename)


def replay(
    start_query: Callable[..., StreamingQuery], *archives: Archive | FileArchive
) -> None:
    """Replay the archives through a job one part at a time. ``start_query`` takes one stream per archive.

    The job terminates after each part and resumes from its checkpoint for the next.
    """
    for part_index in range(max(archive.parts for archive in archives)):
        for archive in archives:
            archive.release(part_index)
        start_query(*(archive.stream() for archive in archives)).awaitTermination()
