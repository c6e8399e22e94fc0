from random import Random
from statistics import median

import pytest

from tapewright.operators.quantiles import exact_median
from tests.building import collect_dict


@pytest.mark.parametrize("slices", [2, 64, 500])
def test_median_is_exact_across_group_sizes_and_distributions(frame, slices):
    rng = Random(2)
    groups = {
        f"{size} values": [rng.gauss(0, 1) for _ in range(size)]
        for size in (*range(1, 70), 5000, 5001)
    }
    groups |= {
        "all equal": [3.0] * 900,
        "two halves": [0.0, 10.0] * 2000,
        "ties": [1.0, 2.0, 3.0] * 333,
    }
    df = frame(
        "key string, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    actual = collect_dict(
        exact_median(df.repartition(5), "key", "value", slices), "key", "median"
    )
    assert actual == {key: median(values) for key, values in groups.items()}
