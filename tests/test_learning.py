"""Test the fitted models against brute force where an exact optimum exists, and on held-out data otherwise."""

from datetime import timedelta
from itertools import islice, product
from math import log
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from tapewright import catalog
from tapewright.learning import anomalies, forecasts, queries, sector_text, segments
from tapewright.sources import datasets
from tapewright.sources.datasets import BAR_SCHEMA
from tests.building import at, collect_dict, collect_tuples
from tests.comparing import assert_same_rows, run_sql

CUTOFF = queries.TRAINING_CUTOFF
DESCRIPTION_SCHEMA = "ticker string, split string, sector string, description string"


@pytest.fixture
def model_path(tmp_path) -> str:
    return str(tmp_path / "model")


def run_named_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(catalog.load_sql_statement(name), data_dir).to_pandas()


def test_sector_model_beats_majority_class_baseline(spark, large_dir):
    companies = queries.predict_sector(spark, large_dir).toPandas()
    train = companies[companies.split == "train"]
    test = companies[companies.split == "test"]
    baseline = (test.sector == train.sector.mode()[0]).mean()
    assert len(test) >= 100
    assert (test.sector == test.predicted_sector).mean() >= baseline + 0.15
    assert (
        companies.predicted_sector.isin(train.sector).all()
        and companies.confidence.between(0, 1).all()
    )


def test_saved_sector_model_uses_only_train_split_and_ignores_case(frame, model_path):
    companies = [
        ("A", "train", "Energy", "Drills wells."),
        ("B", "train", "Energy", "Drills for gas."),
        ("C", "train", "Media", "Prints papers."),
        ("D", "test", "Mining", "DRILLS"),
        ("E", "test", "Media", "prints"),
        ("F", "unlabelled", None, "1234"),
    ]
    scored = sector_text.predict_sector(
        frame(DESCRIPTION_SCHEMA, companies), model_path
    )
    predicted = collect_dict(scored.rows, "ticker", "predicted_sector")
    assert [predicted[ticker] for ticker in "DEF"] == ["Energy", "Media", "Energy"]
    assert scored.metrics == {"test_accuracy": 0.5, "baseline_accuracy": 0.0}
    result_df = sector_text.score_descriptions(
        PipelineModel.load(model_path), frame("description string", [("PAPERS",)])
    )
    assert collect_tuples(result_df, "predicted_sector") == [("Media",)]


def test_sector_model_keeps_rare_terms_in_large_vocabulary(frame, model_path):
    common = " ".join(
        map("".join, islice(product("abcdefghijklmnopqrstuvwxyz", repeat=4), 270_000))
    )
    companies = [
        ("A", "train", "Energy", f"{common} drills"),
        ("B", "train", "Media", f"{common} prints"),
    ]
    companies += [("C", "test", "Energy", "drills"), ("D", "test", "Media", "prints")]
    assert (
        sector_text.predict_sector(
            frame(DESCRIPTION_SCHEMA, companies), model_path
        ).metrics["test_accuracy"]
        == 1
    )


@pytest.mark.parametrize(
    ("split", "expected"), [("test", (None, None)), ("train", ("Energy", 1.0))]
)
def test_sector_model_handles_single_company_without_tokens(
    frame, model_path, split, expected
):
    scored = sector_text.predict_sector(
        frame(DESCRIPTION_SCHEMA, [("A", split, "Energy", "42")]), model_path
    )
    assert collect_tuples(scored.rows, "predicted_sector", "confidence") == [expected]


def test_volume_forecast_beats_naive_baseline(spark, medium_dir, model_path):
    scored = forecasts.forecast_bar_volume(
        datasets.minute_bars(spark, medium_dir), CUTOFF, model_path
    )
    bars = scored.rows.toPandas()
    rmse = {
        name: ((bars[name] - bars.log_volume) ** 2).mean() ** 0.5
        for name in ("naive_forecast", "forecast")
    }
    assert len(bars) >= 1000 and rmse["forecast"] <= 0.9 * rmse["naive_forecast"]
    assert scored.metrics == pytest.approx(
        {f"{name}_rmse": error for name, error in rmse.items()}
    )


def test_next_move_auc_beats_chance(spark, large_dir, model_path):
    scored = forecasts.predict_next_move(
        datasets.minute_bars(spark, large_dir), CUTOFF, model_path
    )
    bars = scored.rows.toPandas()
    n_up = bars.went_up.sum()
    n_down = (~bars.went_up).sum()
    auc = (bars.probability_up.rank()[bars.went_up].sum() - n_up * (n_up + 1) / 2) / (
        n_up * n_down
    )
    assert len(bars) >= 2000 and auc >= 0.53
    assert scored.metrics["area_under_roc"] == pytest.approx(auc, abs=1e-12)


VOLUME_EXAMPLES_SQL = """
    SELECT ticker, bar_time, ln(1 + volume) AS log_volume,
           lag(log_volume) OVER (PARTITION BY ticker ORDER BY bar_time) AS naive_forecast
    FROM (SELECT DISTINCT * FROM minute_bars WHERE isfinite(volume) AND volume >= 0)
    QUALIFY naive_forecast IS NOT NULL"""
MOVE_EXAMPLES_SQL = """
    WITH bars AS (SELECT DISTINCT * FROM minute_bars WHERE isfinite(close_price) AND close_price > 0)
    SELECT bar.ticker, bar.bar_time, later.close_price > bar.close_price AS went_up
    FROM bars AS bar JOIN bars AS later
      ON later.ticker = bar.ticker AND later.bar_time = bar.bar_time + INTERVAL 1 MINUTE
    WHERE later.close_price <> bar.close_price"""


@pytest.mark.parametrize(
    ("job", "estimate", "examples"),
    [
        pytest.param(
            forecasts.forecast_bar_volume, "forecast", VOLUME_EXAMPLES_SQL, id="volume"
        ),
        pytest.param(
            forecasts.predict_next_move, "probability_up", MOVE_EXAMPLES_SQL, id="move"
        ),
    ],
)
def test_forecasts_score_every_example_without_lookahead_bias(
    spark, odd_dir, tmp_path, job, estimate, examples
):
    bars = datasets.minute_bars(spark, odd_dir)
    as_of = at("02-18 15:00")
    factor = when(col("bar_time") > as_of, 3).otherwise(1)
    perturbed_bars = bars.withColumns(
        {name: col(name) * factor for name in ("close_price", "volume")}
    )
    scores = job(bars, CUTOFF, str(tmp_path / "a")).rows
    perturbed_scores = job(perturbed_bars, CUTOFF, str(tmp_path / "b")).rows

    expected = run_sql(f"FROM ({examples}) WHERE bar_time >= '{CUTOFF}'", odd_dir)
    assert_same_rows(scores.drop(estimate).toArrow(), expected)
    assert np.isfinite(scores.toPandas()[estimate]).all()
    past_scores = (
        df.where(col("bar_time") <= as_of) for df in (scores, perturbed_scores)
    )
    assert_same_rows(
        *(df.select("ticker", "bar_time", estimate).toArrow() for df in past_scores)
    )


@pytest.mark.parametrize(
    "job", [forecasts.forecast_bar_volume, forecasts.predict_next_move]
)
@pytest.mark.parametrize("earlier_bars", [0, 2, 10])
def test_forecasts_handle_small_or_single_class_training_data(
    frame, model_path, job, earlier_bars
):
    steps = range(-earlier_bars, 4)
    bars = [
        ("AAA", CUTOFF + timedelta(minutes=step), None, None, None, 100.0 + step, 0.0)
        for step in steps
    ]
    predictions = [
        row[-1]
        for row in collect_tuples(job(frame(BAR_SCHEMA, bars), CUTOFF, model_path).rows)
    ]
    assert len(predictions) >= 3 and all(
        0 <= prediction <= 1 for prediction in predictions
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "large_dir"])
def test_clusters_are_compact_and_report_distance_to_centroid(
    request, spark, model_path, folder
):
    tickers = queries.cluster_trading_profiles(
        spark, request.getfixturevalue(folder), model_path
    ).toPandas()
    features = tickers[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (scaled - scaled.groupby(tickers.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(tickers.distance, np.sqrt(squared_distances), atol=1e-9)
    assert set(tickers.cluster_no) == set(range(5)) and squared_distances.mean() <= 1.65
    assert [
        spark.read.parquet(f"{model_path}/{table}").count()
        for table in ("scaling", "centres")
    ] == [3, 5]


def test_identical_profiles_form_one_cluster(frame, model_path):
    bars = frame(
        BAR_SCHEMA, [(ticker, CUTOFF, 1.0, 1.1, 1.0, 1.0, 9.0) for ticker in "AABC"]
    )
    clustered = segments.cluster_profiles(
        segments.build_trading_profiles(bars), model_path
    )
    assert sorted(collect_tuples(clustered)) == [
        pytest.approx((ticker, 0.0, log(10), 0.1, 0, 0.0)) for ticker in "ABC"
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_factor_model_is_optimal_rank_three_approximation(
    request, spark, model_path, folder
):
    data_dir = request.getfixturevalue(folder)
    bars = run_named_sql("priced_provider_bars", data_dir).sort_values("bar_time")
    closes = bars.groupby(["ticker", bars.bar_time.dt.date]).close_price
    returns = np.log(closes.last() / closes.first()).unstack(fill_value=0.0)

    result = queries.return_factor_model(spark, data_dir, model_path).toPandas()
    pivoted = result.pivot(index="ticker", columns="trade_date")

    np.testing.assert_allclose(pivoted["session_return"], returns, atol=1e-12)
    np.testing.assert_allclose(
        pivoted["common_return"] + pivoted["residual"], returns, atol=1e-12
    )
    assert (pivoted["residual"].values ** 2).sum() == pytest.approx(
        (np.linalg.svdvals(returns)[3:] ** 2).sum()
    )
    loadings = [
        vector
        for _, vector in sorted(
            collect_tuples(spark.read.parquet(f"{model_path}/loadings"))
        )
    ]
    factors = [
        vector
        for _, vector in sorted(
            collect_tuples(spark.read.parquet(f"{model_path}/factor_returns"))
        )
    ]
    assert len(factors[0]) == 3
    np.testing.assert_allclose(
        np.array(loadings) @ np.array(factors).T, pivoted["common_return"], atol=1e-12
    )


def compute_reference_garch(
    returns: pd.Series, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    long_run_variance = (returns**2).mean()
    variance, log_likelihood = long_run_variance, 0.0
    for value in returns:
        log_likelihood -= 0.5 * (np.log(variance) + value**2 / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, variance


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_garch_grid_search_finds_maximum_likelihood(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    fits = (
        queries.garch_volatility_forecast(spark, data_dir)
        .toPandas()
        .set_index("ticker")
    )
    returns_by_ticker = (
        run_named_sql("minute_returns", data_dir)
        .sort_values("bar_time")
        .groupby("ticker")
        .log_return
    )
    eligible = {
        ticker: returns
        for ticker, returns in returns_by_ticker
        if len(returns) >= 30 and returns.any()
    }
    grid = (
        np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
        / 20
    )
    assert sorted(fits.index) == sorted(eligible)
    for ticker, returns in eligible.items():
        fit = fits.loc[ticker]
        assert fit.return_count == len(returns)
        assert (fit.log_likelihood, fit.next_variance) == pytest.approx(
            compute_reference_garch(returns, fit.alpha, fit.beta)
        )
        assert fit.log_likelihood == pytest.approx(
            compute_reference_garch(returns, *grid)[0].max(), abs=1e-6
        )


def test_flags_outliers_but_not_level_shift(frame):
    rng, bars = Random(6), []
    for step in range(300):
        level = (120 if step >= 200 else 100) + rng.gauss(0, 0.05)
        close = level * {50: 10, 100: 0.97}.get(step, 1)
        volume = rng.uniform(500, 1500) * (1000 if step == 150 else 1)
        measures = (level, level + 0.1, min(level - 0.1, close), close, volume)
        bars.append(("AAA", CUTOFF + timedelta(minutes=step), *measures))
    flagged_df = anomalies.score_bar_anomalies(frame(BAR_SCHEMA, bars * 2)).where(
        "is_suspect"
    )
    assert sorted(collect_tuples(flagged_df, "bar_time")) == [
        (CUTOFF + timedelta(minutes=step),) for step in (50, 100, 150)
    ]


def test_flags_outliers_at_day_boundaries_and_non_positive_closes(frame):
    rng, start = Random(7), at("02-25 14:30")
    times = [
        start + timedelta(days=day, minutes=minute)
        for day in range(3)
        for minute in range(100)
    ]
    multipliers = {30: 0, 60: -1, 100: 1.05, 199: 0.95}
    closes = [
        (100 + rng.gauss(0, 0.05)) * multipliers.get(step, 1) for step in range(300)
    ]
    closes[101] = None
    bars = frame(
        BAR_SCHEMA,
        [("AAA", time, *[close] * 4, 1000.0) for time, close in zip(times, closes)],
    )
    is_suspect = collect_dict(
        anomalies.score_bar_anomalies(bars), "bar_time", "is_suspect"
    )
    assert is_suspect == {time: step in multipliers for step, time in enumerate(times)}


def test_every_bar_has_finite_anomaly_score(spark, odd_dir):
    scores = queries.anomalous_bar_scores(spark, odd_dir).toPandas()
    assert len(scores) == len(run_named_sql("provider_bars", odd_dir))
    assert np.isfinite(scores.anomaly_score).all() and (scores.anomaly_score >= 0).all()
