"""Incremental load helpers: high-water mark filtering and upserts by key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from tapewright.functions.times import datetime_from_micros
from tapewright.operators.rows import latest_per_key


def high_water_mark(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in a column, or None if it has no non-null values.

    Filtering on a literal rather than a subquery lets Spark prune partitions and skip row groups.
    """
    (max_micros,) = df.agg(unix_micros(F.max(column))).first()
    return None if max_micros is None else datetime_from_micros(max_micros)


def filter_newer_than(
    df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return the rows strictly later than a ``high_water_mark``, or all rows if ``watermark`` is None."""
    return df if watermark is None else df.filter(col(column) > watermark)


def merge_by_key(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert whole rows, using null-safe key matching.

    Without ``order_by``, updates must be unique per key and always replace the target row. With it, a key may have
    several updates and the highest-sorting row from either side is kept, so arrival order does not matter.
    """
    if order_by:
        return latest_per_key(target_df.unionByName(updates_df), key, order_by)
    return anti_join_by_key(target_df, updates_df, key).unionByName(updates_df)


def anti_join_by_key(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using null-safe key matching."""
    return df.alias("rows").join(
        other_df.alias("others"), _null_safe_join_condition(key), "left_anti"
    )


def with_matching_row(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], output_column: str
) -> DataFrame:
    """Add the ``other_df`` row with the same key as the struct ``output_column``, or null if there is no match."""
    struct_df = other_df.select(*key, struct(*other_df.columns).alias(output_column))
    return (
        df.alias("rows")
        .join(struct_df.alias("others"), _null_safe_join_condition(key), "left")
        .select("rows.*", output_column)
    )


def _null_safe_join_condition(key: Sequence[str]) -> list[Column]:
    return [col(f"rows.{name}").eqNullSafe(col(f"others.{name}")) for name in key]
