"""Materialization and caching of intermediate results that survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapewright.sources.folders import Folder, OwnedFolder, unique_name

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a directory under the shared checkpoint directory, to be deleted when the application exits."""
    folder = OwnedFolder(
        Folder(spark, get_checkpoint_dir(spark)), f"tapewright-{label}"
    )
    folder.remove_on_exit()
    return folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def materialize(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write the rows to a scratch table and read them back.

    This truncates lineage and gives the optimizer accurate size statistics. Spark reads thousands of rows at a time,
    so set ``large_rows`` for megabyte-sized rows to store each in its own row group.
    """
    return materialize_to_path(
        rows,
        (create_scratch_folder(rows.sparkSession, "rows") / "rows").path,
        large_rows,
    )


def materialize_to_path(
    rows: DataFrame, path: str, large_rows: bool = False
) -> DataFrame:
    """Write the rows to ``path``, which must not exist yet, and read them back."""
    options = {"parquet.block.row.count.limit": 1} if large_rows else {}
    rows.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark, "interim")
    try:
        yield lambda rows: materialize_to_path(
            rows, (folder / unique_name("rows")).path
        )
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
