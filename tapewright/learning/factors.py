"""Statistical factor model of daily returns: the best low-rank approximation of the ticker-by-date matrix.

There are far more tickers than dates, so tasks accumulate the date-by-date Gram matrix, whose size depends only on
the number of dates. Its leading eigenvectors are the factors.
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from tapewright.analytics.bars import all_positive
from tapewright.functions.times import utc_date
from tapewright.sources.days import collect_distinct_days
from tapewright.sources.scratch import materialize, materialize_to_path

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_session_returns(minute_bars: DataFrame) -> DataFrame:
    """Compute each ticker's log return from the first to the last close of a UTC day. Duplicate bars have no effect."""
    daily_groups = minute_bars.where(all_positive("close_price")).groupBy(
        "ticker", utc_date("bar_time").alias("trade_date")
    )
    ratio = max_by("close_price", "bar_time") / min_by("close_price", "bar_time")
    return daily_groups.agg(log(ratio).alias("session_return"))


def fit_factor_model(returns: DataFrame, model_path: str, rank: int = 3) -> DataFrame:
    """Decompose each ticker's return on each date into a common component and a residual.

    Missing returns are filled with 0. Writes the ``factor_returns`` and ``loadings`` tables under ``model_path``.
    """
    returns_by_date = map_from_entries(
        collect_list(struct("trade_date", "session_return"))
    )
    ticker_returns = materialize(
        returns.groupBy("ticker").agg(returns_by_date.alias("by_date"))
    )
    dates = sorted(collect_distinct_days(ticker_returns, explode(map_keys("by_date"))))
    date_array = lit(dates).cast("array<date>")
    return_vector = transform(
        date_array, lambda day: zeroifnull(try_element_at("by_date", day))
    )
    matrix = ticker_returns.select("ticker", return_vector.alias("row"))

    factors = materialize_to_path(
        _compute_top_factors(matrix, dates, rank), f"{model_path}/factor_returns"
    )
    daily_factors = factors.agg(
        sort_array(collect_list(struct("trade_date", "factors")))
    ).scalar()
    returns_with_factors = matrix.withColumn("days", daily_factors).select(
        "ticker",
        zip_with(
            "days", "row", lambda day, value: day.withField("session_return", value)
        ).alias("cells"),
    )
    factor_indices = range(min(rank, len(dates)))
    fitted = returns_with_factors.withColumn(
        "loadings", array(*map(_factor_loading, factor_indices)).cast("array<double>")
    )
    fitted.select("ticker", "loadings").write.parquet(f"{model_path}/loadings")

    common_return = sum(
        (col("loadings")[k] * col("factors")[k] for k in factor_indices), lit(0.0)
    )
    return fitted.select("ticker", "loadings", inline("cells")).select(
        "ticker",
        "trade_date",
        "session_return",
        common_return.alias("common_return"),
        (col("session_return") - common_return).alias("residual"),
    )


def _factor_loading(factor: int) -> Column:
    """Project a ticker's returns onto one factor."""
    return aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell["factors"][factor] * cell["session_return"],
    )


def _compute_top_factors(matrix: DataFrame, dates: list[date], rank: int) -> DataFrame:
    """Compute each date's ``factors``: its entries in the matrix's leading right singular vectors."""
    partial_grams = matrix.select("row").mapInPandas(
        partial(_compute_partial_gram_matrix, size=len(dates)),
        "cell long, product double",
    )
    gram_entries = (
        partial_grams.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((len(dates), len(dates)))
    gram.flat[gram_entries["cell"].to_numpy()] = gram_entries["product"].to_numpy()
    vectors = np.linalg.eigh(gram).eigenvectors[:, ::-1][:, :rank]
    # Eigenvector signs are arbitrary. Normalise them so that the stored tables are comparable across runs.
    vectors = vectors * np.where(vectors.sum(axis=0) < 0, -1, 1)
    table = pa.table(
        {
            "trade_date": pa.array(dates, pa.date32()),
            "factors": pa.array(vectors.tolist(), pa.list_(pa.float64())),
        }
    )
    return matrix.sparkSession.createDataFrame(table)


def _compute_partial_gram_matrix(
    batches: Iterable[pd.DataFrame], size: int
) -> Iterator[pd.DataFrame]:
    gram = np.zeros((size, size))
    for batch in batches:
        rows = np.stack(batch["row"].to_numpy())
        gram += rows.T @ rows
    nonzero_indices = np.flatnonzero(gram)
    yield pd.DataFrame({"cell": nonzero_indices, "product": gram.flat[nonzero_indices]})
