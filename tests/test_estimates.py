"""Test approximate aggregates against exact results. The large dataset has enough rows to make the sketches lossy."""

from datetime import date
from math import ceil, floor

import pandas as pd
import pytest
from pyspark.sql.functions import col, length, timestamp_seconds

from tapewright import catalog
from tapewright.analytics import queries as analytics
from tapewright.analytics.sectors import TAIL_QUANTILES
from tapewright.audits import queries as audits
from tapewright.audits import traffic
from tapewright.functions.times import utc_wall_clock
from tests.building import collect_tuples
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ticks(data_dir) -> pd.DataFrame:
    columns = """ticker, transaction_id, ingestion_time::DATE AS load_date,
                 (epoch_us(ingestion_time) - epoch_us(processing_time)) / 1e6 AS lag"""
    return run_sql(
        f"SELECT {columns} FROM ({catalog.load_sql_statement('keyed_ticks')})", data_dir
    ).to_pandas()


def assert_quantiles(
    row: dict, values: pd.Series, quantiles: dict[str, float], rank_error: float
) -> None:
    sorted_values, size = sorted(values), len(values)
    for name, quantile in quantiles.items():
        min_rank = max(floor((quantile - rank_error) * size), 1)
        max_rank = min(ceil((quantile + rank_error) * size) + 1, size)
        assert (
            sorted_values[min_rank - 1] - 1e-12
            <= row[name]
            <= sorted_values[max_rank - 1] + 1e-12
        ), (name, row)


def test_lag_quantiles(spark, data_dir, ticks):
    estimates = {
        row["load_date"]: row
        for row in audits.approx_lag_quantiles(spark, data_dir).toArrow().to_pylist()
    }
    exact = dict(list(ticks.dropna(subset="lag").groupby("load_date").lag))
    assert estimates.keys() == exact.keys()
    for day, lags in exact.items():
        assert (estimates[day]["ticks"], estimates[day]["max_lag"]) == (
            len(lags),
            lags.max(),
        )
        assert_quantiles(estimates[day], lags, traffic.LAG_QUANTILES, 0.005)


def test_sector_tail_returns(spark, data_dir):
    rows = analytics.approx_sector_tail_returns(spark, data_dir).toArrow().to_pylist()
    estimates = {(row["sector"], row["trade_date"]): row for row in rows}
    exact = run_sql(
        f"""SELECT sector, bar_time::DATE AS day, list(log_return) AS returns
            FROM ({catalog.load_sql_statement("minute_returns")})
            LEFT JOIN ({catalog.load_sql_statement("dim_company")}) USING (ticker)
            GROUP BY ALL""",
        data_dir,
    )
    assert len(rows) == exact.num_rows
    for group in exact.to_pylist():
        row = estimates[group["sector"], group["day"]]
        assert row["return_count"] == len(group["returns"])
        assert_quantiles(row, group["returns"], TAIL_QUANTILES, 0.002)


def test_daily_cardinality(spark, data_dir, ticks):
    daily_rows = sorted(
        collect_tuples(audits.approx_daily_cardinality(spark, data_dir))
    )
    assert [(day, count) for day, count, *_ in daily_rows] == list(
        ticks.groupby("load_date").size().items()
    )
    for day, _, *estimates in daily_rows:
        daily_pdf = ticks[ticks.load_date == day]
        cumulative_pdf = ticks[ticks.load_date <= day]
        exact = [
            daily_pdf.ticker.nunique(),
            daily_pdf.transaction_id.nunique(),
            cumulative_pdf.transaction_id.nunique(),
        ]
        assert estimates == pytest.approx(exact, rel=0.05)


def test_saturated_sketches_have_bounded_size_merge_across_dates_and_ignore_duplicates(
    spark,
):
    id_col = col("id")
    ticks_df = spark.range(300_000).select(
        (id_col % 50_000).cast("string").alias("ticker"),
        utc_wall_clock(timestamp_seconds(id_col)).alias("trade_timestamp"),
        timestamp_seconds(id_col % 3 * 86_400).alias("ingestion_time"),
    )
    sketches = traffic.daily_sketches(ticks_df)
    sketches_with_duplicates = traffic.daily_sketches(
        ticks_df.union(ticks_df.repartition(3))
    )
    last_two_days = date(1970, 1, 2), date(1970, 1, 3)
    (estimates,) = collect_tuples(
        traffic.estimate_cardinality_between(sketches, *last_two_days)
    )
    assert estimates == pytest.approx((50_000, 200_000), rel=0.05)
    assert collect_tuples(
        traffic.estimate_cardinality_between(sketches_with_duplicates, *last_two_days)
    ) == [estimates]
    assert max(collect_tuples(sketches, length("bars"))) < (9 * 2**traffic.SKETCH_BITS,)
