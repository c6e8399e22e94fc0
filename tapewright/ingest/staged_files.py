"""Bulk-load files from a stage shared by both feeds, routing each line to a log based on its content."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when, xxhash64

from tapewright.functions.documents import has_key, rejection_reason
from tapewright.functions.times import datetime_from_micros
from tapewright.lake import Lake
from tapewright.operators.joins import find_orphan_rows
from tapewright.sources.days import collect_distinct_days
from tapewright.sources.folders import Folder, marking_writer
from tapewright.sources.scratch import cached


def is_company_envelope(document: Column) -> Column:
    """Check whether a document belongs to the company feed, indicated by a ``raw_data`` key (even a null one)."""
    return has_key(document, "raw_data")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``kind`` column that classifies each line as blank, rejected (with a ``reason``), company or price."""
    text = col("line_text")
    kind = (
        when(col("reason") == "empty", "blank")
        .when(col("reason").isNotNull(), "rejected")
        .when(is_company_envelope(text), "company")
        .otherwise("price")
    )
    return lines.withColumn("reason", rejection_reason(text)).withColumn("kind", kind)


def load_staged_lines(
    lines: DataFrame, lake: Lake, now: datetime | None = None
) -> None:
    """Load files not yet in ``lake.loaded_files``. The ingestion time is ``now``, defaulting to each file's ``put_at``.

    A load first persists its plan and commits by appending to that log, whose load count determines the next load ID.
    If a plan already exists, the interrupted load is resumed with the same files and timestamps before any new files.
    """
    if (lake.load_plans / _get_next_load_id(lake)).is_finished():
        _execute_load_plan(lines, lake, _get_next_load_id(lake))
    ingestion_time = col("put_at") if now is None else lit(now)
    files = lines.select("file_id", ingestion_time.alias("ingestion_time")).distinct()
    pending_files = find_orphan_rows(
        files, "file_id", lake.loaded_files.read(), "file_id"
    )
    if not pending_files.isEmpty():
        load_id = _get_next_load_id(lake)
        marking_writer(pending_files).parquet((lake.load_plans / load_id).path)
        _execute_load_plan(lines, lake, load_id)


def load_staged_folder(
    path: str, lake: Lake, now: datetime | None = None, since: date | None = None
) -> None:
    """Run ``load_staged_lines`` on a folder of newline-delimited JSON files, which may be compressed.

    Files are identified by path, size and modification time, so an upload that reuses a name is loaded again. If
    ``since`` is set, only date subfolders (such as ``2026-02-20``) on or after that date are listed, so the cost
    of a load does not grow with the total number of staged files.
    """
    stage = Folder(lake.spark, path)
    paths = (
        [(stage / name).path for name in stage.glob("????-??-??") if name >= str(since)]
        if since
        else [path]
    )
    if not paths:
        return
    files = _read_files(lake.spark, paths, "binaryFile").select(
        *_file_metadata_columns()
    )
    loaded_files = lake.loaded_files.read(
        collect_distinct_days(files, lake.loaded_files.day)
    )
    pending_files = find_orphan_rows(files, "file_id", loaded_files, "file_id")
    (oldest_micros,) = pending_files.agg(unix_micros(F.min("put_at"))).first()
    if oldest_micros is not None:
        # This filter is pushed down to the file listing, so older files are never opened.
        is_recent = col("_metadata.file_modification_time") >= datetime_from_micros(
            oldest_micros
        )
        raw_lines = _read_files(lake.spark, paths, "text").filter(is_recent)
        lines = raw_lines.select(
            *_file_metadata_columns(), col("value").alias("line_text")
        )
        # Add a blank line per file so that empty files are also recorded as loaded.
        load_staged_lines(
            lines.unionByName(pending_files.withColumn("line_text", lit(""))), lake, now
        )


def _get_next_load_id(lake: Lake) -> str:
    return f"staged-{len(lake.loaded_files.loads()):08d}"


def _execute_load_plan(lines: DataFrame, lake: Lake, load_id: str) -> None:
    plan = lake.load_plans.read_parquet(
        "file_id bigint, ingestion_time timestamp", [load_id]
    )
    kind = col("kind")
    with cached(classify_lines(lines.join(plan, "file_id"))) as classified:
        raw = classified.withColumn("record_content", col("line_text"))
        lake.raw_prices.append(raw.filter(kind == "price"), load_id)
        lake.raw_companies.append(raw.filter(kind == "company"), load_id)
        lake.rejected_lines.append(classified.filter(kind == "rejected"), load_id)
        row_counts = (
            count_if(kind == name).alias(f"{name}_rows")
            for name in ("price", "company", "rejected")
        )
        lake.loaded_files.append(
            classified.groupBy("file_id", "file_name", "put_at").agg(*row_counts),
            load_id,
        )


def _read_files(spark: SparkSession, paths: list[str], file_format: str) -> DataFrame:
    return spark.read.load(paths, file_format, recursiveFileLookup=True)


def _file_metadata_columns() -> list[Column]:
    metadata = col("_metadata")
    return [
        xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ).alias("file_id"),
        metadata["file_name"].alias("file_name"),
        metadata["file_modification_time"].alias("put_at"),
    ]
