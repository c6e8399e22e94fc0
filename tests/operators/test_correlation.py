from random import Random
from statistics import correlation

import numpy as np
import pytest

from tapewright.operators.correlation import PANEL_SIZE, top_correlations
from tests.building import collect_tuples

MIN_SHARED = 8


def observations() -> dict[str, dict[int, float]]:
    rng = Random(4)
    series = {
        f"m{index:02}": {
            step: rng.gauss(0, 1) for step in rng.sample(range(40), rng.randint(5, 35))
        }
        for index in range(24)
    }
    series["whole"] = {step: rng.gauss(0, 1) for step in range(40)}
    duplicate_series = {f"twin{index}": series["whole"] for index in range(5)}
    return series | duplicate_series | {"flat": dict.fromkeys(range(40), 0.1)}


def brute_force_top_correlations(series, groups) -> list[tuple]:
    rows = []
    for member, member_values in series.items():
        candidates = []
        for partner, partner_values in series.items():
            steps = sorted(member_values.keys() & partner_values.keys())
            samples = [member_values[step] for step in steps], [
                partner_values[step] for step in steps
            ]
            in_same_group = (
                partner != member
                and groups[member]
                and groups[member] == groups[partner]
            )
            if (
                in_same_group
                and len(steps) >= MIN_SHARED
                and all(len(set(sample)) > 1 for sample in samples)
            ):
                candidates.append((partner, len(steps), correlation(*samples)))
        candidates.sort(key=lambda candidate: (-round(candidate[2], 9), candidate[0]))
        rows += [
            (member, rank, *candidate)
            for rank, candidate in enumerate(candidates[:3], 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("panel_size", [2, 512])
def test_top_correlations_match_brute_force(frame, panel_size):
    series = observations()
    groups = dict.fromkeys(series, "large") | {
        "m00": "small",
        "m01": "small",
        "m02": "alone",
        "m03": None,
    }
    periods = [
        (member, period, steps, [values[step] for step in steps])
        for member, values in series.items()
        for period in range(4)
        if (steps := [step for step in values if step // 10 == period])
    ]
    result_df = top_correlations(
        frame(
            "member string, period long, steps array<long>, values array<double>",
            periods,
        ),
        frame("member string, group string", groups.items()),
        count=3,
        min_shared=MIN_SHARED,
        panel_size=panel_size,
    )
    expected = [
        pytest.approx(row) for row in brute_force_top_correlations(series, groups)
    ]
    assert (
        sorted(
            collect_tuples(
                result_df, "member", "place", "partner", "shared", "correlation"
            )
        )
        == expected
    )


def test_group_larger_than_panel_size_matches_full_correlation_matrix(frame):
    values = np.random.default_rng(5).normal(size=(PANEL_SIZE + 200, 30))
    names = [f"m{index:04}" for index in range(len(values))]
    periods = [
        (name, 0, list(range(30)), member_values)
        for name, member_values in zip(names, values.tolist())
    ]
    series_df = frame(
        "member string, period long, steps array<short>, values array<double>", periods
    )
    result_df = top_correlations(
        series_df,
        frame("member string, group string", [(name, "all") for name in names]),
        3,
        20,
    )
    top_indices = np.argsort(-np.corrcoef(values), axis=1)[:, 1:4]
    expected = [
        (name, rank, names[index])
        for name, row in zip(names, top_indices)
        for rank, index in enumerate(row, 1)
    ]
    assert sorted(collect_tuples(result_df, "member", "place", "partner")) == expected
