"""Directory operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tapewright.session import apply_scale_settings

SUCCESS_MARKER = "_SUCCESS"
GLOB_CHARACTERS = frozenset("*?[]{}\\")


def marking_writer(rows: DataFrame, dynamic: bool = False) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates ``SUCCESS_MARKER`` regardless of cluster defaults.

    With ``dynamic``, only the partitions present in ``rows`` are overwritten.
    """
    apply_scale_settings(rows.sparkSession)
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "dynamic" if dynamic else "static",
    }
    return rows.write.mode("overwrite").options(**options)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


@dataclass(frozen=True)
class Folder:
    """A file system path and the Spark session used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        path, file_system = self._in_hadoop()
        return file_system.exists(path)

    def create(self) -> None:
        path, file_system = self._in_hadoop()
        file_system.mkdirs(path)

    def move_to(self, target: Folder) -> None:
        """Move this directory or file to ``target``, which must be on the same file system and not yet exist."""
        (path, file_system), (target_path, _) = self._in_hadoop(), target._in_hadoop()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def is_finished(self) -> bool:
        """Return whether this directory has the success marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a pattern such as ``*/day=*``."""
        path, file_system = (self / pattern)._in_hadoop()
        matches = (
            status.getPath().toString() for status in file_system.globStatus(path) or []
        )
        return sorted(
            "/".join(full_path.split("/")[-1 - pattern.count("/") :])
            for full_path in matches
        )

    def holding(self, entry: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain ``entry``."""
        return [path.partition("/")[0] for path in self.glob(f"*/{entry}")]

    def read_parquet(self, schema: str, parts: Sequence[str]) -> DataFrame:
        """Read Parquet files from the subdirectories in ``parts``, without listing any others."""
        if not parts:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *((self / part).path for part in parts), recursiveFileLookup=True
        )

    def write_no_rows(self, schema: str) -> None:
        """Overwrite a partition with an empty DataFrame. Dynamic overwrite skips partitions with no new rows."""
        marking_writer(empty_dataframe(self.spark, schema)).parquet(self.path)

    def _in_hadoop(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A new, uniquely named directory. Only these can be deleted, and only by the run that created them."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / unique_name(prefix)).path)
        self.create()

    def remove(self, entry: str = "") -> None:
        """Recursively delete ``entry``, or the whole directory if no entry is given."""
        path, file_system = (self / entry)._in_hadoop()
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        path, file_system = self._in_hadoop()
        file_system.deleteOnExit(path)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
