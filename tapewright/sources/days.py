"""Day partitioning helpers, so that jobs list, read and rewrite only the partitions they need."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame

from tapewright.sources.folders import Folder

DAY_COLUMN = "day"
DAY_PARTITION_GLOB = f"{DAY_COLUMN}=*"
# The value Spark uses in the partition directory name when the day is null.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Days = Collection[date | None]


def collect_distinct_days(df: DataFrame, day: Column) -> Days:
    """Collect the distinct values of a date expression, with None for null. Low cardinality keeps the result small."""
    return {value for (value,) in df.select(day).distinct().collect()}


def with_day_partition(df: DataFrame, day: Column, rebalanced: bool) -> DataFrame:
    """Add the day partition column.

    Each task writes one file per day it holds, which produces small files when rows are few or span many days.
    Rebalancing shuffles each day's rows together, while still splitting a large day across multiple tasks.
    """
    df_with_day = df.withColumn(DAY_COLUMN, day)
    return df_with_day.hint("rebalance", DAY_COLUMN) if rebalanced else df_with_day


def day_partition_name(day: date | None) -> str:
    return f"{DAY_COLUMN}={day or NULL_DAY_PARTITION}"


def list_day_partitions(table_dir: Folder) -> list[date | None]:
    """List the days that have a partition in the table directory."""
    partition_values = (
        name.partition("=")[2] for name in table_dir.glob(DAY_PARTITION_GLOB)
    )
    return [
        None if value == NULL_DAY_PARTITION else date.fromisoformat(value)
        for value in partition_values
    ]
