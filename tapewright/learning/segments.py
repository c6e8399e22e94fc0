"""Clustering of tickers by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from tapewright.analytics.bars import all_positive, has_valid_volume
from tapewright.operators.joins import lookup
from tapewright.sources.scratch import materialize, materialize_to_path

FEATURES = ("log_bars", "mean_log_volume", "mean_range")


def build_trading_profiles(minute_bars: DataFrame) -> DataFrame:
    """Compute each ticker's ``FEATURES``: log bar count, mean log volume and mean relative high-low range."""
    high = col("high_price")
    low = col("low_price")
    valid_bars = minute_bars.filter(
        all_positive("low_price", "high_price") & (high >= low) & has_valid_volume()
    )
    bars = valid_bars.select(
        "ticker", "bar_time", "volume", ((high - low) / low).alias("range")
    ).distinct()
    return bars.groupBy("ticker").agg(
        log(count("*")).alias("log_bars"),
        avg(log1p("volume")).alias("mean_log_volume"),
        avg("range").alias("mean_range"),
    )


def cluster_profiles(
    profiles: DataFrame, model_path: str, num_clusters: int = 5, num_runs: int = 2
) -> DataFrame:
    """Cluster the output of ``build_trading_profiles`` with k-means on standardised features.

    Keeps the run with the lowest training cost. Writes the ``scaling`` and ``centres`` tables under ``model_path``.
    """
    profiles = materialize(profiles)
    scaling_df = materialize_to_path(
        _compute_scaling_params(profiles), f"{model_path}/scaling"
    )
    scaling_params = {row.feature: row for row in scaling_df.collect()}
    if not scaling_params:
        return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    z_scores = {
        f"z_{name}": (col(name) - scaling_params[name].mean)
        * scaling_params[name].factor
        for name in FEATURES
    }
    points = profiles.withColumns(z_scores).withColumn(
        "features", array_to_vector(array(*z_scores))
    )
    models = (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no", tol=0.01).fit(
            points
        )
        for seed in range(num_runs)
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    means = clustered.groupBy("cluster_no").agg(
        *(avg(f"z_{name}").alias(f"centre_{name}") for name in FEATURES)
    )
    centres = materialize_to_path(means, f"{model_path}/centres")
    distance = sqrt(
        sum((col(f"z_{name}") - col(f"centre_{name}")) ** 2 for name in FEATURES)
    )
    return lookup(clustered, centres, "cluster_no").select(
        "ticker", *FEATURES, "cluster_no", distance.alias("distance")
    )


def _compute_scaling_params(profiles: DataFrame) -> DataFrame:
    """Compute each feature's ``mean`` and the ``factor`` that scales it to unit variance (0 for a constant feature)."""
    mean = avg("value")
    stddev = stddev_pop("value")
    # Means of equal values can differ by floating-point error, which must not be scaled up as real variance.
    factor = when(stddev > 1e-12 * F.abs(mean), 1 / stddev).otherwise(0.0)
    feature_values = profiles.unpivot("ticker", list(FEATURES), "feature", "value")
    return feature_values.groupBy("feature").agg(
        mean.alias("mean"), factor.alias("factor")
    )
