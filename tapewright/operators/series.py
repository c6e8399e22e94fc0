"""Ordered computations over series that may be too large for a single task.

A window partitioned only by key sorts all rows of a hot key in one task. To avoid this skew, each series is
split into blocks. Window functions run within each block, and the state needed from preceding blocks is
computed from one small summary per block and joined back to the rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    first,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class Series:
    """A series definition: non-null partition ``keys``, an ascending ``order`` and a non-decreasing ``block``."""

    keys: Sequence[str]
    block: str
    order: str

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, self.block]

    @property
    def in_block(self) -> WindowSpec:
        """Ordered window over the rows of one block."""
        return Window.partitionBy(*self.block_keys).orderBy(self.order)

    @property
    def earlier_rows(self) -> WindowSpec:
        """Frame of the block's rows preceding the current row. Requires unique order values."""
        return self.in_block.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def before_now(self) -> WindowSpec:
        """Frame of the block's rows with a strictly smaller order value. Requires an integer order column."""
        return self.in_block.rangeBetween(Window.unboundedPreceding, -1)

    @property
    def up_to_now(self) -> WindowSpec:
        """Frame of the block's rows up to and including the current row and its ties."""
        return self.in_block.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def over_blocks(self) -> WindowSpec:
        """Ordered window over the block summaries of one series."""
        return Window.partitionBy(*self.keys).orderBy(self.block)

    @property
    def earlier_blocks(self) -> WindowSpec:
        return self.over_blocks.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True, eq=False)
class PartialAggregate:
    """An aggregate that can be computed per block and then reapplied to the partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def max_aggregate(value: Column | str) -> PartialAggregate:
    """Build a max aggregate that ignores nulls. If a struct's first field is the order, this selects the latest."""
    return PartialAggregate(value, F.max, greatest)


def sum_aggregate(value: Column | str) -> PartialAggregate:
    """Build a sum aggregate that returns 0 when there are no values."""
    return PartialAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def with_running_aggregates(
    df: DataFrame, series: Series, frame: WindowSpec, **aggs: PartialAggregate
) -> DataFrame:
    """Add one column per aggregate, computed from the start of the series to the end of ``frame``.

    ``frame`` must be the series' ``earlier_rows``, ``before_now`` or ``up_to_now``.
    """
    summaries = df.groupBy(series.block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    prefix_aggs = summaries.withColumns(
        {
            name: agg.aggregate(name).over(series.earlier_blocks)
            for name, agg in aggs.items()
        }
    )
    return df.join(prefix_aggs, series.block_keys, "left").withColumns(
        {
            name: agg.combine(col(name), agg.aggregate(agg.value).over(frame))
            for name, agg in aggs.items()
        }
    )


def with_neighbours(df: DataFrame, series: Series, column: str) -> DataFrame:
    """Add the previous and next non-null values of a column as ``before`` and ``after``, across block boundaries.

    The column must be a struct whose first field is the order column. Order values must be unique per series.
    """

    def nearest_non_null(offset_func: str, name: str, window: WindowSpec) -> Column:
        return expr(f"{offset_func}({name}) IGNORE NULLS").over(window)

    boundaries = df.groupBy(series.block_keys).agg(
        F.min(column).alias("opening"), F.max(column).alias("closing")
    )
    block_neighbours = boundaries.select(
        *series.block_keys,
        nearest_non_null("lag", "closing", series.over_blocks).alias("before"),
        nearest_non_null("lead", "opening", series.over_blocks).alias("after"),
    )
    return df.join(block_neighbours, series.block_keys, "left").withColumns(
        {
            "before": coalesce(
                nearest_non_null("lag", column, series.in_block), "before"
            ),
            "after": coalesce(
                nearest_non_null("lead", column, series.in_block), "after"
            ),
        }
    )


def with_lookback(df: DataFrame, series: Series, count: int) -> DataFrame:
    """Prepend copies of the series' ``count`` preceding rows to each block, flagged with ``is_lookback``.

    A window over ``series.in_block`` that looks back at most ``count`` rows then matches a window over the
    whole series. Drop the copies afterwards. Order values must be unique per series.
    """
    row = struct(
        series.order,
        *(
            name
            for name in df.columns
            if name not in (*series.block_keys, series.order)
        ),
    )
    reverse_rank = row_number().over(
        Window.partitionBy(*series.block_keys).orderBy(desc(series.order))
    )
    blocks = df.withColumn("_in_tail", reverse_rank <= count).groupBy(series.block_keys)
    tails = blocks.agg(
        F.min(series.order).alias("_start"),
        collect_list(when(col("_in_tail"), row)).alias("_tail"),
    )
    # Blocks are never empty, so looking back ``count`` blocks is always enough.
    preceding_rows = flatten(
        collect_list("_tail").over(series.over_blocks.rowsBetween(-count, -1))
    )
    lookback = tails.withColumn(
        "_tail", F.slice(sort_array(preceding_rows, asc=False), 1, count)
    )
    is_block_start = col(series.order) == col("_start")
    expanded_rows = when(is_block_start, array_append("_tail", row)).otherwise(
        array(row)
    )
    return (
        df.join(lookback, series.block_keys, "left")
        .select(*series.block_keys, "_start", inline(expanded_rows))
        .withColumn("is_lookback", col(series.order) < col("_start"))
        .drop("_start")
    )


def number_runs(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    run_weight: Column | None = None,
) -> DataFrame:
    """Number the runs of consecutive rows with null-safe equal ``columns``. Order values must be unique per series.

    Adds ``starts_run`` and ``run_no``, which is 1-based within each series. A row that starts a run increments the
    number by one, or by ``run_weight``, which lets it represent earlier runs that are no longer in the input.
    """
    value = struct(*columns)
    weight = lit(1) if run_weight is None else run_weight
    # Null for the first row of a block, which has to be compared with the previous block.
    flagged = df.withColumn("starts_run", value != lag(value).over(series.in_block))
    run_count = F.sum(when(col("starts_run"), weight).otherwise(0))
    summaries = flagged.groupBy(series.block_keys).agg(
        min_by(value, series.order).alias("first"),
        max_by(value, series.order).alias("last"),
        min_by(weight, series.order).alias("first_weight"),
        run_count.alias("inner_runs"),
    )
    is_new_run = ~col("first").eqNullSafe(lag("last").over(series.over_blocks))
    runs = col("inner_runs") + when(col("_opens_run"), col("first_weight")).otherwise(0)
    run_offsets = summaries.withColumn("_opens_run", is_new_run).select(
        *series.block_keys,
        "_opens_run",
        zeroifnull(F.sum(runs).over(series.earlier_blocks)).alias("_runs_before"),
    )
    return (
        flagged.join(run_offsets, series.block_keys, "left")
        .withColumn("starts_run", coalesce("starts_run", "_opens_run"))
        .withColumn("run_no", col("_runs_before") + run_count.over(series.up_to_now))
        .drop("_opens_run", "_runs_before")
    )


def max_block_rows(decay: float) -> int:
    """Return the maximum rows per block that keeps the ``with_decayed_sums`` weights safely within double range."""
    if not 0 < decay < 1:
        raise ValueError(f"A decay must lie between 0 and 1, not at {decay}")
    return math.floor(math.log(1e-200, decay))


def with_decayed_sums(
    df: DataFrame, series: Series, terms: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add an exponentially decayed sum, ``sum = value + decay * previous sum``, for each named ``(value, decay)``.

    ``series.order`` must number the rows of a series consecutively. The recurrence unrolls to a running
    sum of values weighted by ``decay ** -position``, which a window can compute. Positions restart in
    each block, and block size must not exceed ``max_block_rows``.
    """
    position = col(series.order)
    block_sums = df.withColumn(
        "_step", position - first(series.order).over(series.up_to_now)
    ).withColumns(
        {
            name: F.pow(decay, "_step")
            * F.sum(value / F.pow(decay, "_step")).over(series.up_to_now)
            for name, (value, decay) in terms.items()
        }
    )
    summaries = block_sums.groupBy(series.block_keys).agg(
        F.min(position).alias("start"),
        F.max(struct(position.alias("position"), *terms)).alias("end"),
    )
    # Beyond this many rows the weight underflows a double, so the term is exactly 0.
    max_lookback = max(
        math.ceil(math.log(math.ulp(0.0), decay)) for _, decay in terms.values()
    )
    lookback_window = (
        Window.partitionBy(*series.keys).orderBy("start").rangeBetween(-max_lookback, 0)
    )
    preceding_ends = summaries.withColumn(
        "end", lag("end").over(series.over_blocks)
    ).withColumn("ends", collect_list("end").over(lookback_window))

    def sum_preceding_blocks(name: str, decay: float) -> Column:
        return F.aggregate(
            "ends",
            lit(0.0),
            lambda acc, end: acc
            + end[name] * F.pow(decay, col("start") - end["position"]),
        )

    sums = (
        sum_preceding_blocks(name, decay).alias(name)
        for name, (_, decay) in terms.items()
    )
    prefix_sums = preceding_ends.select(
        *series.block_keys, struct(*sums).alias("_carried")
    )
    return (
        block_sums.join(prefix_sums, series.block_keys, "left")
        .withColumns(
            {
                name: col(name) + col("_carried")[name] * F.pow(decay, "_step")
                for name, (_, decay) in terms.items()
            }
        )
        .drop("_step", "_carried")
    )
