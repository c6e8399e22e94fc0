"""Tests that blockwise series operators match a single sequential pass over the full series."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import array, col, lag, zeroifnull

from tapewright.operators import series as operators
from tapewright.operators.series import Series
from tests.building import collect_tuples

SERIES = Series(keys=("key",), block="block", order="position")
BLOCK_LENGTHS = {
    "ragged": [1, 1, 7, 1, 1, 1, 1, 20, 2, 3],
    "one block": [12],
    "one row": [1],
}
VALUES = {
    key: Random(key).choices([None, -1.0, 1.0, 1.0, 4.0], k=sum(sizes))
    for key, sizes in BLOCK_LENGTHS.items()
}


@pytest.fixture
def rows(frame):
    data = []
    for key, sizes in BLOCK_LENGTHS.items():
        blocks = [3 * index for index, size in enumerate(sizes) for _ in range(size)]
        data += [
            (key, blocks[position], position, value)
            for position, value in enumerate(VALUES[key])
        ]
    return frame("key string, block int, position long, value double", reversed(data))


def collect_by_key(df, column) -> dict[str, list]:
    sorted_rows = sorted(collect_tuples(df, "key", "position", column))
    return {
        key: [value for row_key, _, value in sorted_rows if row_key == key]
        for key in VALUES
    }


def test_running_aggregates_cover_all_preceding_rows(rows):
    aggregates = {
        "total": operators.sum_aggregate("value"),
        "top": operators.max_aggregate("value"),
    }
    result = collect_by_key(
        operators.with_running_aggregates(
            rows, SERIES, SERIES.earlier_rows, **aggregates
        ),
        array("total", "top"),
    )
    for key, values in VALUES.items():
        prefixes = [
            [value for value in values[:end] if value is not None]
            for end in range(len(values))
        ]
        assert result[key] == [
            [sum(prefix), max(prefix, default=None)] for prefix in prefixes
        ]


def test_lookback_spans_multiple_short_blocks(rows):
    lagged_df = operators.with_lookback(rows, SERIES, 5).withColumn(
        "lag", lag("position", 5).over(SERIES.in_block)
    )
    result = collect_by_key(lagged_df.filter(~col("is_lookback")), "lag")
    for key, values in VALUES.items():
        assert result[key] == [
            position - 5 if position >= 5 else None for position in range(len(values))
        ]


def test_runs_continue_across_blocks_with_null_safe_equality(rows):
    result = collect_by_key(operators.number_runs(rows, SERIES, ["value"]), "run_no")
    for key, values in VALUES.items():
        assert result[key] == list(
            accumulate(
                (curr != prev for prev, curr in zip(values, values[1:])), initial=1
            )
        )


def test_decayed_sums_match_recurrence_relation(rows):
    result = collect_by_key(
        operators.with_decayed_sums(rows, SERIES, {"sum": (zeroifnull("value"), 0.8)}),
        "sum",
    )
    for key, values in VALUES.items():
        expected = accumulate(
            (value or 0.0 for value in values), lambda total, value: value + 0.8 * total
        )
        assert result[key] == pytest.approx(list(expected), abs=1e-12)
