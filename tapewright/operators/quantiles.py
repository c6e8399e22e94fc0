"""An exact median for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, struct, when

from tapewright.operators.joins import lookup


def exact_median(
    df: DataFrame, key: str, value_column: str, num_quantiles: int = 500
) -> DataFrame:
    """Return the exact ``median`` and ``count`` of a non-null column for each non-null key.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This instead uses
    approximate percentiles to bound each group's median. Values outside the bounds are only counted, and only
    the distinct values within them are sorted: about one in ``num_quantiles``.
    """
    half_width = 0.5 / num_quantiles
    # The sketch's rank error is a tenth of the half width, so the bounds always contain the lower median.
    bounds = percentile_approx(
        value_column, [0.5 - half_width, 0.5 + half_width], 20 * num_quantiles
    )
    with_bounds_df = lookup(
        df.select(key, value_column),
        df.groupBy(key).agg(bounds.alias("bracket")),
        key,
        "inner",
    )
    value = col(value_column)
    lower_bound = col("bracket")[0]
    upper_bound = col("bracket")[1]
    bucket = (
        when(value < lower_bound, float("-inf"))
        .when(value > upper_bound, float("inf"))
        .otherwise(value)
    )
    # Group by a struct so the aggregation does not depend on the join's partitioning and Spark can split skewed keys.
    grouped = with_bounds_df.groupBy(struct(key, bucket.alias("level")).alias("cell"))
    # The upper median may be the first value above the upper bound, so keep each bucket's minimum.
    histogram_df = grouped.agg(
        count("*").alias("size"), F.min(value_column).alias(value_column)
    ).select("cell.*", "size", value_column)
    window = Window.partitionBy(key)
    ranked_df = histogram_df.withColumns(
        {
            "last_rank": F.sum("size").over(window.orderBy("level")),
            "count": F.sum("size").over(window),
        }
    )
    lower_median = F.min(when(2 * col("last_rank") >= col("count"), value))
    upper_median = F.min(when(2 * col("last_rank") > col("count"), value))
    return ranked_df.groupBy(key, "count").agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
