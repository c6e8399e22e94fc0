"""SparkSession setup for the CLI, and the settings that jobs apply to caller-provided sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning for large jobs. These settings do not affect results.
SCALE_SETTINGS = {
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SHORT_SPLIT = "16m"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tapewright")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply any ``SCALE_SETTINGS`` that are not already set on the session. Called by writes and lookups."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def short_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Use small file splits for the actions inside a ``with`` block, unless a split size is already configured.

    Spark's default split holds millions of compressed JSON documents. Parsing and sorting them takes about a
    minute per task, and the stragglers leave the other cores idle.
    """
    if spark.conf.get(SPLIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SPLIT_SETTING, SHORT_SPLIT)
    try:
        yield
    finally:
        spark.conf.unset(SPLIT_SETTING)
