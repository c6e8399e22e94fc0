"""Staging area for compressed, newline-delimited JSON files awaiting ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapewright.functions.documents import to_single_line
from tapewright.sources.folders import SUCCESS_MARKER, Folder, marking_writer
from tapewright.sources.logs import RawLog


def stage_ndjson(documents: DataFrame, upload_dir: Folder) -> None:
    """Write the JSON strings in ``record_content`` to an upload directory as gzip files, one document per line."""
    lines = documents.select(to_single_line(col("record_content")))
    marking_writer(lines).text(upload_dir.path, compression="gzip")


def load_raw_json(upload_dir: Folder, ingestion_time: datetime) -> DataFrame:
    """Read an upload's documents as raw rows with the given ``ingestion_time``."""
    lines = upload_dir.spark.read.text(upload_dir.path)
    return lines.select(
        col("value").alias("record_content"),
        lit(ingestion_time).alias("ingestion_time"),
    )


def load_new_uploads(
    staging_dir: Folder, log: RawLog, ingestion_time: datetime
) -> list[str]:
    """Append the completed uploads that are not yet in the log, and return their names.

    The upload name is used as the load ID, so the log itself tracks which uploads have been ingested.
    """
    pending_uploads = sorted(
        set(staging_dir.holding(SUCCESS_MARKER)) - set(log.loads())
    )
    for name in pending_uploads:
        log.append(load_raw_json(staging_dir / name, ingestion_time), name)
    return pending_uploads
