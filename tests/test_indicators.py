"""Test recursive indicators against sequential reference implementations over each ticker's full history."""

from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest

from tapewright import catalog
from tapewright.analytics import indicators
from tapewright.sources import datasets
from tests.building import at, write_data_folder
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def unbroken_dir(spark, tmp_path_factory) -> str:
    """Write five days of gap-free minute bars to produce maximum-length blocks. One close is an outlier."""
    rng = Random(5)
    closes = list(
        accumulate((rng.choice([-0.5, 0.0, 0.5]) for _ in range(7200)), initial=5000.0)
    )
    closes[2000] *= 100
    closes[3000:3100] = [closes[3000]] * 100
    bar_times = (
        at("02-02 00:00") + timedelta(minutes=offset) for offset in range(len(closes))
    )
    bars = [
        ("AAA", bar_time, None, None, None, close, None)
        for bar_time, close in zip(bar_times, closes)
    ]
    return write_data_folder(tmp_path_factory.mktemp("unbroken"), {"minute_bars": bars})


def exponential_moving_average(values, span: int) -> np.ndarray:
    return np.array(
        list(
            accumulate(
                values,
                lambda average, value: average + 2 / (span + 1) * (value - average),
            )
        )
    )


def macd_by_loop(closes: list[float]) -> dict[str, np.ndarray]:
    fast = exponential_moving_average(closes, 12)
    slow = exponential_moving_average(closes, 26)
    return {
        "ema_fast": fast,
        "ema_slow": slow,
        "macd": fast - slow,
        "signal_line": exponential_moving_average(fast - slow, 9),
    }


def strength_by_loop(closes: list[float]) -> dict[str, list[float]]:
    def apply_wilder_smoothing(sign: int):
        deltas = [max(sign * (curr - prev), 0) for prev, curr in pairwise(closes)]
        return accumulate(
            deltas[14:],
            lambda average, delta: (13 * average + delta) / 14,
            initial=sum(deltas[:14]) / 14,
        )

    rsi = [
        100 * gain / (gain + loss) if gain + loss else 50
        for gain, loss in zip(apply_wilder_smoothing(1), apply_wilder_smoothing(-1))
    ]
    return {"close_price": closes, "rsi": ([np.nan] * 14 + rsi)[: len(closes)]}


@pytest.mark.parametrize("folder", ["odd_dir", "unbroken_dir", "medium_dir"])
@pytest.mark.parametrize(
    ("job", "by_loop"),
    [
        (indicators.macd_signal, macd_by_loop),
        (indicators.relative_strength_index, strength_by_loop),
    ],
)
def test_indicator_matches_reference_implementation(
    request, spark, folder, job, by_loop
):
    data_dir = request.getfixturevalue(folder)
    sort_keys = ["ticker", "bar_time"]
    bars = (
        run_sql(catalog.load_sql_statement("priced_provider_bars"), data_dir)
        .to_pandas()
        .sort_values(sort_keys)
    )
    result = (
        job(datasets.minute_bars(spark, data_dir))
        .toArrow()
        .to_pandas()
        .sort_values(sort_keys)
    )
    assert result[sort_keys].values.tolist() == bars[sort_keys].values.tolist()
    for ticker, history in bars.groupby("ticker"):
        for column, expected in by_loop(history.close_price.tolist()).items():
            np.testing.assert_allclose(
                result[result.ticker == ticker][column], expected, rtol=1e-9, atol=1e-9
            )


def test_short_ema_span_does_not_overflow_on_full_day_of_bars(spark, unbroken_dir):
    bars = datasets.minute_bars(spark, unbroken_dir)
    result = indicators.macd_signal(bars, fast=2).toPandas().sort_values("bar_time")
    closes = bars.toPandas().sort_values("bar_time").close_price
    np.testing.assert_allclose(
        result.ema_fast, exponential_moving_average(closes, 2), rtol=1e-9
    )


def test_macd_signal_span_must_differ_from_other_spans(spark, empty_dir):
    with pytest.raises(ValueError, match="signal span"):
        indicators.macd_signal(datasets.minute_bars(spark, empty_dir), fast=9)
