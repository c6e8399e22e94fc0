"""Row-level operators for bad record handling, ranking, deduplication and cleaning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc_nulls_last,
    lit,
    nanvl,
    raise_error,
    when,
)


class Split(NamedTuple):
    """Accepted and rejected records. Each input row appears in exactly one of the two DataFrames."""

    accepted: DataFrame
    rejected: DataFrame


def split_bad_records(validated_df: DataFrame) -> Split:
    """Separate rows with a rejection ``reason`` from valid rows, so that bad records do not fail the job."""
    reason = col("reason")
    return Split(
        validated_df.filter(reason.isNull()).drop("reason"),
        validated_df.filter(reason.isNotNull()),
    )


def keep_if_rejected(raw_column: str) -> Column:
    """Keep the raw text only for rows with a rejection ``reason``, to reduce the size of valid rows."""
    return when(col("reason").isNotNull(), col(raw_column)).alias(raw_column)


def fail_on_bad_records(validated_df: DataFrame, raw_column: str) -> DataFrame:
    """Fail the job when a row with a rejection ``reason`` is evaluated, including its ``raw_column`` in the error."""
    error = raise_error(concat_ws(": ", "reason", raw_column))
    return validated_df.filter(
        when(col("reason").isNull(), True).otherwise(error.isNull())
    ).drop("reason")


def top_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows for each key, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Nulls rank last; null keys form a group."""
    return top_per_key(
        df, keys, [desc_nulls_last(column) for column in order_by], 1
    ).drop("place")


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in the given double columns."""
    return df.withColumns({name: nanvl(name, lit(None)) for name in columns})
