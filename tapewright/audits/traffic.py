"""Volume, cardinality and ingestion latency audits for the raw price log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    when,
    xxhash64,
)

from tapewright.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    seconds_between,
    utc_date,
    utc_instant,
)
from tapewright.lake import Lake
from tapewright.models.prices import bar_key_columns
from tapewright.operators.series import Series, max_aggregate, with_running_aggregates
from tapewright.sources.tables import Table

LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 2_000
# A distinct-count sketch keeps 2 ** 14 hashes: 128 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def compute_ingestion_lateness(ticks: DataFrame) -> DataFrame:
    """Summarize the delay from bar time to ingestion and count out-of-order ticks, per load hour.

    A tick is out of order if it arrives after a later bar for the same ticker.
    """
    arrivals = (
        ticks.filter(col("ticker").isNotNull())
        .groupBy("ticker", "ingestion_time", "trade_time")
        .agg(count("trade_timestamp").alias("copies"))
        .filter(col("copies") > 0)
        .withColumns(
            {
                "load_hour": floor_timestamp("ingestion_time", HOUR),
                "load": unix_micros("ingestion_time"),
            }
        )
    )
    series = Series(keys=("ticker",), block="load_hour", order="load")
    with_newest_bar = with_running_aggregates(
        arrivals, series, series.before_now, newest_bar=max_aggregate("trade_time")
    )
    tick_count = col("copies")
    delay = seconds_between("trade_time", "ingestion_time")
    return with_newest_bar.groupBy("load_hour").agg(
        F.sum(tick_count).alias("ticks"),
        F.sum(
            when(delay > (5 * MINUTE).total_seconds(), tick_count).otherwise(0)
        ).alias("over_five_minutes"),
        F.sum(when(delay > DAY.total_seconds(), tick_count).otherwise(0)).alias(
            "over_one_day"
        ),
        (F.sum(delay * tick_count) / F.sum(tick_count)).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
        F.sum(
            when(col("newest_bar") > col("trade_time"), tick_count).otherwise(0)
        ).alias("out_of_order"),
    )


def detect_ingestion_gaps(
    raw: DataFrame, threshold: timedelta = 15 * MINUTE
) -> DataFrame:
    """Return gaps longer than ``threshold`` between consecutive loads, with the row count of the load after each gap.

    Only ingestion times are read. They can be bucketed by ``threshold``, because a longer gap cannot fit in one bucket.
    """
    loads = raw.groupBy("ingestion_time").count()
    buckets = loads.groupBy(
        floor_timestamp("ingestion_time", threshold).alias("slot")
    ).agg(
        F.min("ingestion_time").alias("resumed_at"),
        F.max("ingestion_time").alias("last_load"),
        min_by("count", "ingestion_time").alias("rows_on_resuming"),
    )
    # An unpartitioned window is safe here: the bucket count is bounded, at 96 per day by default.
    gaps = buckets.withColumn(
        "stopped_at", F.lag("last_load").over(Window.orderBy("slot"))
    )
    gap_seconds = seconds_between("stopped_at", "resumed_at")
    return gaps.filter(gap_seconds > threshold.total_seconds()).select(
        "stopped_at",
        "resumed_at",
        (gap_seconds / MINUTE.total_seconds()).alias("minutes"),
        "rows_on_resuming",
    )


def estimate_lag_quantiles(ticks: DataFrame) -> DataFrame:
    """Return the maximum and approximate quantiles of the lag from poll to raw table, in seconds, per load date."""
    lag = seconds_between(utc_instant(col("processing_time")), "ingestion_time")
    quantiles = percentile_approx("lag", list(LAG_QUANTILES.values()), LAG_ACCURACY)
    daily_stats = (
        ticks.select(utc_date("ingestion_time").alias("load_date"), lag.alias("lag"))
        .groupBy("load_date")
        .agg(
            count("lag").alias("ticks"),
            F.max("lag").alias("max_lag"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )
    return daily_stats.filter(col("ticks") > 0)


def find_heavy_hitters(ticks: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return tickers that account for at least ``min_share`` of all ticks.

    The counts are exact: each task shuffles only one count per ticker, which costs little more than a sketch.
    """
    counts = (
        ticks.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(count("*").alias("approx_ticks"))
    )
    with_total = counts.withColumn(
        "total_ticks", counts.agg(F.sum("approx_ticks")).scalar()
    )
    share = col("approx_ticks") / col("total_ticks")
    heavy_hitters = with_total.filter(share >= min_share)
    return heavy_hitters.select(
        "ticker", "approx_ticks", share.alias("approx_share"), "total_ticks"
    )


def get_sketch_table(lake: Lake) -> Table:
    """Return the table that stores the output of ``daily_sketches``."""
    schema = "load_date date, ticks bigint, tickers binary, bars binary"
    return Table(lake.analytics / "daily_sketches", schema, ["load_date"])


def daily_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and fixed-size sketches of distinct tickers and bars, per load date.

    A theta sketch keeps the smallest hashes, so it is unaffected by duplicates or row order.
    """
    ticker_hash = when(col("ticker").isNotNull(), xxhash64("ticker"))
    hashed = ticks.select(
        "ingestion_time",
        ticker_hash.alias("ticker"),
        xxhash64(*bar_key_columns()).alias("bar"),
    )
    return hashed.groupBy(utc_date("ingestion_time").alias("load_date")).agg(
        count("*").alias("ticks"),
        theta_sketch_agg("ticker", SKETCH_BITS).alias("tickers"),
        theta_sketch_agg("bar", SKETCH_BITS).alias("bars"),
    )


def estimate_daily_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per load date, plus the cumulative distinct bar count."""
    # An unpartitioned window is safe here: there is only one row per day.
    bars_to_date = theta_union_agg("bars", SKETCH_BITS).over(
        Window.orderBy("load_date")
    )
    return sketches.select(
        "load_date",
        "ticks",
        theta_sketch_estimate("tickers").alias("approx_tickers"),
        theta_sketch_estimate("bars").alias("approx_bars"),
        theta_sketch_estimate(bars_to_date).alias("approx_bars_to_date"),
    )


def estimate_cardinality_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct tickers and bars over an inclusive range of load dates, without rescanning the raw log."""
    return sketches.filter(col("load_date").between(start_date, end_date)).select(
        theta_sketch_estimate(theta_union_agg("tickers", SKETCH_BITS)).alias(
            "approx_tickers"
        ),
        theta_sketch_estimate(theta_union_agg("bars", SKETCH_BITS)).alias(
            "approx_bars"
        ),
    )
