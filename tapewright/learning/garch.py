"""GARCH(1,1) with variance targeting, fitted to each ticker's one-minute returns by grid search.

With ``v`` the mean squared return, the recursion unrolls to ``v + alpha * S``, where ``S`` is the sum of the previous
``r * r - v`` terms with decay factor ``beta``. Given its initial ``S``, each block of a ticker's history can be scored
independently and the log-likelihoods summed, so no task needs a ticker's full history.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    collect_list,
    element_at,
    lit,
    max_by,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tapewright.analytics.bars import BAR_SERIES_SPEC

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The search grid covers all multiples of 1 / GRID_STEPS with alpha + beta < 1, which keeps the variance stationary.
GRID_STEPS = 20
_DECAYS = np.arange(GRID_STEPS) / GRID_STEPS
_ALPHA_INDEX, _BETA_INDEX = np.nonzero(
    np.add.outer(range(GRID_STEPS), range(GRID_STEPS)) < GRID_STEPS
)


def forecast_garch_variance(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Estimate each ticker's ``alpha`` and ``beta`` by maximum likelihood and forecast its next variance.

    ``returns`` is the output of ``minute_returns``.
    """
    time_ordered = sort_array(
        collect_list(struct("bar_time", (col("log_return") ** 2).alias("square")))
    )
    blocks = returns.groupBy(BAR_SERIES_SPEC.block_keys).agg(
        time_ordered["square"].alias("squares")
    )
    initial_states = _compute_block_initial_states(blocks).where(
        (col("return_count") >= min_returns) & (col("mean_square") > 0)
    )
    score_udf = pandas_udf(
        _score_blocks, "likelihoods array<double>, next_variances array<double>"
    )
    scored = blocks.join(initial_states, BAR_SERIES_SPEC.block_keys).withColumn(
        "fit", score_udf("squares", "mean_square", "carried")
    )
    zeros = array_repeat(lit(0.0), len(_ALPHA_INDEX))
    ticker_scores = scored.groupBy("ticker", "return_count").agg(
        aggregate(collect_list("fit.likelihoods"), zeros, _add_arrays).alias(
            "likelihoods"
        ),
        max_by("fit.next_variances", "block").alias("next_variances"),
    )
    best_position = array_position("likelihoods", array_max("likelihoods")).cast("int")
    return ticker_scores.select(
        "ticker",
        "return_count",
        element_at(lit(_DECAYS[_ALPHA_INDEX]), best_position).alias("alpha"),
        element_at(lit(_DECAYS[_BETA_INDEX]), best_position).alias("beta"),
        array_max("likelihoods").alias("log_likelihood"),
        element_at("next_variances", best_position).alias("next_variance"),
    )


def _compute_block_initial_states(blocks: DataFrame) -> DataFrame:
    """Return each block's ticker-level statistics and ``carried``, its initial ``S`` for every decay factor."""
    decays = lit(_DECAYS)
    summaries = blocks.select(
        *BAR_SERIES_SPEC.block_keys,
        size("squares").alias("length"),
        _decayed_sum(lit(1.0)).alias("total"),
        transform(decays, _decayed_sum).alias("ends"),
    )
    ticker_window = Window.partitionBy("ticker")
    with_ticker_stats = summaries.withColumns(
        {
            "return_count": F.sum("length").over(ticker_window),
            "mean_square": F.sum("total").over(ticker_window)
            / F.sum("length").over(ticker_window),
            "earlier": collect_list(struct("length", "ends")).over(
                BAR_SERIES_SPEC.earlier_blocks
            ),
        }
    )

    def compute_initial_state(decay: Column, index: Column) -> Column:
        def advance_state(state: Column, block: Column) -> Column:
            block_decay = F.pow(decay, block["length"])
            return (
                state * block_decay
                + block["ends"][index]
                - col("mean_square") * (1 - block_decay) / (1 - decay)
            )

        return aggregate("earlier", lit(0.0), advance_state)

    return with_ticker_stats.select(
        *BAR_SERIES_SPEC.block_keys,
        "return_count",
        "mean_square",
        transform(decays, compute_initial_state).alias("carried"),
    )


def _decayed_sum(decay: Column) -> Column:
    return aggregate("squares", lit(0.0), lambda acc, square: acc * decay + square)


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _score_blocks(
    squares: pd.Series, mean_squares: pd.Series, carried: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(_score_block, squares, mean_squares, carried),
        columns=["likelihoods", "next_variances"],
    )


def _score_block(
    squares: np.ndarray, mean_square: float, carried: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's log-likelihood and one-step-ahead variance for every grid point."""
    decayed_sums = np.empty((len(squares) + 1, GRID_STEPS))
    decayed_sums[0], decayed_sums[1:] = carried, (squares - mean_square)[:, None]
    # Prefix scan: each pass doubles the number of terms that each sum covers.
    stride = 1
    while stride < len(decayed_sums):
        decayed_sums[stride:] += _DECAYS**stride * decayed_sums[:-stride]
        stride *= 2
    variances = mean_square + _DECAYS[_ALPHA_INDEX] * decayed_sums[:, _BETA_INDEX]
    fitted_variances = variances[:-1]
    return (
        -0.5
        * (np.log(fitted_variances) + squares[:, None] / fitted_variances).sum(axis=0),
        variances[-1].copy(),
    )
