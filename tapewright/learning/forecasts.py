"""Next-bar forecasts for each ticker, trained on the bars before a cutoff and tested on the rest."""

import math
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    lag,
    lit,
    log,
    log1p,
    sin,
    sqrt,
    struct,
    tanh,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from tapewright.analytics.bars import (
    BAR_SERIES_SPEC,
    LONG_BLOCK_DURATION,
    all_positive,
    deduplicate_bars,
    has_valid_volume,
)
from tapewright.functions.times import DAY, MINUTE, seconds_between
from tapewright.learning.fitting import ScoringResult, fit_and_save
from tapewright.models.prices import PRICES
from tapewright.operators.series import with_lookback
from tapewright.sources.scratch import materialize

VOLUME_WINDOWS = (5, 30)
DAY_HARMONICS = (1, 2)
VOLUME_FEATURES = (
    "naive_forecast",
    *(f"mean_of_{window_size}" for window_size in VOLUME_WINDOWS),
    *(
        f"{trig_name}_{harmonic}"
        for harmonic in DAY_HARMONICS
        for trig_name in ("sin", "cos")
    ),
)
DIRECTION_FEATURES = ("last_move", "earlier_move", "move_within_bar", "place_in_range")
# Typical magnitude of a one-minute return. Much larger returns saturate, so bad prints cannot distort the fit.
RETURN_SCALE = 0.001
# Light regularisation keeps the fit well defined when features are collinear or the classes are perfectly separable.
REG_PARAM = 0.0001


def build_volume_examples(minute_bars: DataFrame) -> DataFrame:
    """Build each bar's ``log_volume`` label and ``VOLUME_FEATURES``: the ticker's lagged volumes and time of day."""
    bars = deduplicate_bars(
        minute_bars.filter(has_valid_volume()), ["volume"], LONG_BLOCK_DURATION
    )
    series = with_lookback(bars, BAR_SERIES_SPEC, max(VOLUME_WINDOWS)).withColumn(
        "log_volume", log1p("volume")
    )
    features = {"naive_forecast": lag("log_volume").over(BAR_SERIES_SPEC.in_block)}
    for window_size in VOLUME_WINDOWS:
        features[f"mean_of_{window_size}"] = avg("log_volume").over(
            BAR_SERIES_SPEC.in_block.rowsBetween(-window_size, -1)
        )
    day_angle = 2 * math.pi * unix_seconds("bar_time") / DAY.total_seconds()
    for harmonic in DAY_HARMONICS:
        features |= {
            f"sin_{harmonic}": sin(harmonic * day_angle),
            f"cos_{harmonic}": cos(harmonic * day_angle),
        }
    examples = series.withColumns(features).filter(
        ~col("is_lookback") & col("naive_forecast").isNotNull()
    )
    return examples.select("ticker", "bar_time", "log_volume", *VOLUME_FEATURES)


def forecast_bar_volume(
    minute_bars: DataFrame, cutoff: datetime, model_path: str
) -> ScoringResult:
    """Forecast the log volume of the bars from ``cutoff`` onward with linear regression.

    Falls back to the naive forecast when there is no training data.
    """
    examples = materialize(build_volume_examples(minute_bars))
    train_df, test_df = _split_train_test(examples, cutoff)
    if train_df.isEmpty():
        forecasts = test_df.withColumn("forecast", col("naive_forecast"))
    else:
        regression = LinearRegression(
            labelCol="log_volume", predictionCol="forecast", regParam=REG_PARAM
        )
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=VOLUME_FEATURES, outputCol="features"),
                regression,
            ]
        )
        forecasts = fit_and_save(pipeline, train_df, model_path).transform(test_df)
    forecast_cols = ["naive_forecast", "forecast"]
    rmse_exprs = [
        sqrt(avg((col(name) - col("log_volume")) ** 2)).alias(f"{name}_rmse")
        for name in forecast_cols
    ]
    metrics = forecasts.agg(*rmse_exprs).first().asDict()
    return ScoringResult(
        forecasts.select("ticker", "bar_time", "log_volume", *forecast_cols), metrics
    )


def build_direction_examples(minute_bars: DataFrame) -> DataFrame:
    """Build the ``went_up`` label and ``DIRECTION_FEATURES`` for bars followed a minute later by a different close."""
    bars = deduplicate_bars(
        minute_bars.filter(all_positive("close_price")), PRICES, LONG_BLOCK_DURATION
    )
    # Each row supplies the label for the previous bar, so no window has to read past the end of its block.
    lagged = with_lookback(bars, BAR_SERIES_SPEC, 3).withColumns(
        {
            "bar": lag(struct("bar_time", *PRICES)).over(BAR_SERIES_SPEC.in_block),
            "one_before": lag("close_price", 2).over(BAR_SERIES_SPEC.in_block),
            "two_before": lag("close_price", 3).over(BAR_SERIES_SPEC.in_block),
        }
    )
    close = col("bar.close_price")
    high = col("bar.high_price")
    low = col("bar.low_price")
    is_next_minute = (
        seconds_between("bar.bar_time", "bar_time") == MINUTE.total_seconds()
    )
    return lagged.filter(
        ~col("is_lookback") & is_next_minute & (col("close_price") != close)
    ).select(
        "ticker",
        "bar.bar_time",
        (col("close_price") > close).alias("went_up"),
        _bounded_return(col("one_before"), close).alias("last_move"),
        _bounded_return(col("two_before"), col("one_before")).alias("earlier_move"),
        _bounded_return(col("bar.open_price"), close).alias("move_within_bar"),
        zeroifnull(tanh(try_divide(2 * close - high - low, high - low))).alias(
            "place_in_range"
        ),
    )


def predict_next_move(
    minute_bars: DataFrame, cutoff: datetime, model_path: str
) -> ScoringResult:
    """Predict the probability of a higher next close with logistic regression, for examples from ``cutoff`` onward."""
    examples = materialize(build_direction_examples(minute_bars)).withColumn(
        "label", col("went_up").cast("double")
    )
    train_df, test_df = _split_train_test(examples, cutoff)
    if train_df.isEmpty():
        scored = test_df.withColumn("probability_up", lit(0.5))
    else:
        regression = LogisticRegression(
            family="binomial", regParam=REG_PARAM, tol=0.0001
        )
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="features"),
                regression,
            ]
        )
        predictions = fit_and_save(pipeline, train_df, model_path).transform(test_df)
        scored = predictions.withColumn(
            "probability_up", vector_to_array(col("probability"))[1]
        )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability_up", numBins=0
    )
    auc = None if test_df.isEmpty() else evaluator.evaluate(scored)
    return ScoringResult(
        scored.select("ticker", "bar_time", "went_up", "probability_up"),
        {"area_under_roc": auc},
    )


def _bounded_return(start_price: Column, end_price: Column) -> Column:
    """Compute the scaled log return, bounded to [-1, 1] with tanh, or 0 where it is undefined."""
    return zeroifnull(tanh(log(try_divide(end_price, start_price)) / RETURN_SCALE))


def _split_train_test(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return examples.filter(col("bar_time") < cutoff), examples.filter(
        col("bar_time") >= cutoff
    )
