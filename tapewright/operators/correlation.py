"""Exact top-k correlations for each series within its group, without materializing a row for every pair.

Each group is split into as few panels (blocks of members) as memory allows. A task processes a tile (a pair
of panels) by accumulating its observations period by period into matrices of sums, and emits only each
member's top matches. Task memory depends only on the panel size, not on the group size or series length.
Each series is shuffled once per panel in its group.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tapewright.operators.joins import lookup
from tapewright.operators.rows import top_per_key

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round correlations to this many decimals for ranking, so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 9
TASK_BYTES = 512 * 2**20
# A task holds six sums per pair of members, plus about six temporary doubles while computing the correlation.
PANEL_SIZE = math.isqrt(TASK_BYTES // (12 * 8))

_PARTNER_SCHEMA = "member string, partner string, group string, shared bigint, correlation double, score double"


def top_correlations(
    series_df: DataFrame,
    groups_df: DataFrame,
    count: int,
    min_shared: int,
    panel_size: int = PANEL_SIZE,
) -> DataFrame:
    """Return the top ``count`` partners for each ``member`` by Pearson correlation over their shared time steps.

    ``series_df`` has one row per ``member`` and ``period``, with the parallel arrays ``steps`` and ``values``.
    ``groups_df`` maps each ``member`` to its ``group``. A pair must share at least ``min_shared`` steps, over which
    neither series is constant. Ties are broken by partner name, ascending.
    """
    lengths_df = series_df.groupBy("member").agg(F.sum(size("steps")).alias("length"))
    members_df = lengths_df.where(col("length") >= min_shared).join(
        groups_df.dropna(), "member"
    )
    assigned_df = lookup(
        series_df, _assign_panels(members_df, panel_size), "member", "inner"
    )
    other_panel = explode(sequence(lit(0), col("panels") - 1))
    tile_id = least("panel", "other") * col("panels") + greatest("panel", "other")
    tiled_df = (
        assigned_df.withColumn("other", other_panel)
        .withColumn("tile", tile_id)
        .drop("panels")
    )
    candidates_df = (
        tiled_df.repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "period")
        .mapInPandas(
            partial(_correlate_tiles, count=count, min_shared=min_shared),
            _PARTNER_SCHEMA,
        )
    )
    return top_per_key(
        candidates_df, ["member"], [desc("score"), asc("partner")], count
    ).drop("score")


def _assign_panels(members_df: DataFrame, panel_size: int) -> DataFrame:
    """Hash each member to a ``panel`` out of its group's ``panels``, and assign its ``slot`` index in name order."""
    panel_counts_df = members_df.groupBy("group").agg(
        ceil(F.count("*") / panel_size).alias("panels")
    )
    assigned_df = lookup(members_df, panel_counts_df, "group").withColumn(
        "panel", pmod(xxhash64("member"), "panels")
    )
    # Partition by a struct. With two columns, Spark could reuse the join's partitioning and run a group in one task.
    slot = (
        row_number().over(
            Window.partitionBy(struct("group", "panel")).orderBy("member")
        )
        - 1
    )
    return assigned_df.select("member", "group", "panels", "panel", slot.alias("slot"))


def _correlate_tiles(
    batches: Iterable[pd.DataFrame], count: int, min_shared: int
) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for (group, _), tile_rows in groupby(rows, attrgetter("group", "tile")):
        results = [
            (member, partner, group, *stats)
            for member, partner, *stats in _find_tile_partners(
                tile_rows, count, min_shared
            )
        ]
        if results:
            yield pd.DataFrame(results)


def _find_tile_partners(
    tile_rows: Iterable[tuple], count: int, min_shared: int
) -> Iterator[tuple]:
    """For each member of a tile's two panels, yield its most correlated partners in the opposite panel."""
    left_names, right_names = {}, {}
    sums = np.zeros((6, 0, 0))
    for _, period_rows in groupby(tile_rows, attrgetter("period")):
        rows = list(period_rows)
        # A diagonal tile pairs a panel with itself, so its members appear on both sides.
        left, right = [row for row in rows if row.panel <= row.other], [
            row for row in rows if row.panel >= row.other
        ]
        if left and right:
            left_names.update((row.slot, row.member) for row in left)
            right_names.update((row.slot, row.member) for row in right)
            sums = _accumulate_period(sums, left, right)
    shared_counts = sums[0]
    correlation = _compute_correlations(sums, min_shared)
    if left_names == right_names:
        correlation = np.triu(correlation) + np.triu(correlation).T
        np.fill_diagonal(correlation, np.nan)
    else:
        yield from _top_partners_per_row(
            correlation.T, shared_counts.T, right_names, left_names, count
        )
    yield from _top_partners_per_row(
        correlation, shared_counts, left_names, right_names, count
    )


def _accumulate_period(
    sums: np.ndarray, left: list[tuple], right: list[tuple]
) -> np.ndarray:
    """Add one period to the pairwise sums of 1, x, y, xx, yy and xy over shared steps."""
    steps = np.unique(np.concatenate([row.steps for row in left + right]))
    (x, x_mask), (y, y_mask) = _as_matrix(left, steps), _as_matrix(right, steps)
    if len(x) > sums.shape[1] or len(y) > sums.shape[2]:
        sums = np.pad(
            sums,
            [
                (0, 0),
                (0, max(len(x) - sums.shape[1], 0)),
                (0, max(len(y) - sums.shape[2], 0)),
            ],
        )
    factors = [
        (x_mask, y_mask),
        (x, y_mask),
        (x_mask, y),
        (x * x, y_mask),
        (x_mask, y * y),
        (x, y),
    ]
    for total, (left_factor, right_factor) in zip(sums, factors):
        total[: len(x), : len(y)] += left_factor @ right_factor.T
    return sums


def _as_matrix(rows: list[tuple], steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two (slots, steps) matrices: the values (0 if missing) and a mask (1 if present)."""
    slots = np.repeat([row.slot for row in rows], [len(row.steps) for row in rows])
    step_indices = np.searchsorted(steps, np.concatenate([row.steps for row in rows]))
    values, mask = np.zeros((2, slots.max() + 1, len(steps)))
    values[slots, step_indices] = np.concatenate([row.values for row in rows])
    mask[slots, step_indices] = 1
    return values, mask


def _compute_correlations(sums: np.ndarray, min_shared: int) -> np.ndarray:
    """Compute pairwise Pearson correlations, with NaN for pairs with too few shared steps or zero variance."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x * sum_x / n
        sq_dev_y = sum_yy - sum_y * sum_y / n
        correlation = (sum_xy - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    # Floating-point error can leave a constant series with a small nonzero sum of squared deviations.
    tolerance = 4 * n * np.finfo(float).eps
    is_valid_pair = (
        (n >= min_shared)
        & (sq_dev_x > tolerance * sum_xx)
        & (sq_dev_y > tolerance * sum_yy)
    )
    return np.where(is_valid_pair, correlation.clip(-1, 1), np.nan)


def _top_partners_per_row(
    correlation: np.ndarray,
    shared_counts: np.ndarray,
    members: dict[int, str],
    partners: dict[int, str],
    count: int,
) -> Iterator[tuple]:
    scores = np.ascontiguousarray(correlation.round(RANKING_DECIMALS))
    scores[np.isnan(scores)] = -np.inf
    for row, member in members.items():
        for _ in range(count):
            # argmax returns the first maximum, so ties go to the lowest slot, whose name sorts first.
            column = scores[row].argmax()
            if scores[row, column] == -np.inf:
                break
            yield member, partners[column], int(
                shared_counts[row, column]
            ), correlation[row, column], scores[row, column]
            scores[row, column] = -np.inf
