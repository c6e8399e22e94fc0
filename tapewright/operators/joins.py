"""Joins that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from tapewright.functions.times import utc_date
from tapewright.operators.series import Series, max_aggregate, with_running_aggregates
from tapewright.operators.sizing import BROADCAST_BYTES, ROW_OVERHEAD_BYTES
from tapewright.session import apply_scale_settings

SIEVE_WORDS = BROADCAST_BYTES // ROW_OVERHEAD_BYTES


def lookup(
    df: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key. Null keys never match.

    No broadcast is forced. The rebalance hint adds a stage boundary, so adaptive query execution (AQE) can
    measure the table, broadcast it if it is small, and otherwise split skewed partitions. AQE cannot split
    them when the join directly follows the aggregation that built the table.
    """
    apply_scale_settings(df.sparkSession)
    return df.join(table.hint("rebalance"), on, how)


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``. Null-safe.

    Uses a blocked Bloom filter stored as a table of at most ``SIEVE_WORDS`` rows, so it can always be broadcast.
    The false positive rate is about 1 in 30 at eight keys per word, and rises as the filter fills.
    """
    return _join_bloom_filter(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` drops. None of their keys are in ``keys_df``."""
    return _join_bloom_filter(df, keys_df, key, "left_anti")


def find_orphan_rows(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose non-null ``child_column`` has no match in ``parent_column``."""
    parent_keys_df = parent.select(col(parent_column).alias(child_column)).distinct()
    return lookup(
        child.filter(col(child_column).isNotNull()),
        parent_keys_df,
        child_column,
        "left_anti",
    )


def filter_by_tickers(df: DataFrame, tickers: DataFrame | Sequence[str]) -> DataFrame:
    """Keep rows whose ``ticker`` is in a list or a DataFrame's ``ticker`` column. Duplicate entries have no effect."""
    if isinstance(tickers, DataFrame):
        return lookup(df, tickers.select("ticker").distinct(), "ticker", "left_semi")
    return df.filter(col("ticker").isin(list(tickers)))


def join_as_of(
    df: DataFrame, versions: DataFrame, on: str, as_of: Column, valid_from: Column
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from`` at or before ``as_of``.

    Both timestamps must be instants, with at most one version per key and instant. Rows with no matching version,
    or with a null key or timestamp, are kept with null attributes. Both sides are unioned into one timeline per key
    and versions are forward-filled, so the join never fans out.
    """
    attributes = [name for name in versions.columns if name != on]
    probe_df = df.select(on, as_of.alias("time"), struct(*df.columns).alias("row"))
    changes_df = versions.filter(col(on).isNotNull() & valid_from.isNotNull()).select(
        on,
        valid_from.alias("time"),
        struct(valid_from.alias("_since"), *attributes).alias("version"),
    )
    timeline_df = probe_df.unionByName(changes_df, allowMissingColumns=True).withColumn(
        "day", utc_date("time")
    )
    series = Series(keys=(on,), block="day", order="time")
    filled_df = with_running_aggregates(
        timeline_df, series, series.up_to_now, latest=max_aggregate("version")
    )
    return filled_df.filter(col("row").isNotNull()).select(
        "row.*", *(f"latest.{name}" for name in attributes)
    )


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*key)
    # Spark treats pmod as nullable. Without zeroifnull it would push a null filter down to the scan of ``keys_df``,
    # which prevents the rest of the plan from reusing that scan.
    word_index = zeroifnull(pmod(shiftright(key_hash, 24), lit(SIEVE_WORDS)))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter_df), might_contain, how)


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)
