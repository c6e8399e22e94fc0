"""Group related tickers by return correlation and by issuer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lower,
    struct,
    trim,
    unix_seconds,
    zeroifnull,
)

from tapewright.analytics.bars import minute_returns
from tapewright.functions.times import MINUTE, seconds_between
from tapewright.operators.components import connected_components
from tapewright.operators.correlation import RANKING_DECIMALS, top_correlations
from tapewright.operators.joins import lookup
from tapewright.sources.scratch import materialize


def find_correlated_peers(
    minute_bars: DataFrame, dimension: DataFrame, count: int = 3, min_shared: int = 20
) -> DataFrame:
    """Find each ticker's top ``count`` industry peers by correlation of one-minute returns."""
    minute_of_day = floor(
        seconds_between("block", "bar_time") / MINUTE.total_seconds()
    ).cast("short")
    observation = struct(
        minute_of_day.alias("steps"), col("log_return").alias("values")
    )
    daily_observations = (
        minute_returns(minute_bars)
        .groupBy("ticker", "block")
        .agg(collect_list(observation).alias("day"))
    )
    member = col("ticker").alias("member")
    series = daily_observations.select(
        member, unix_seconds("block").alias("period"), "day.steps", "day.values"
    )
    industries = dimension.select(member, col("industry").alias("group"))
    return top_correlations(series, industries, count, min_shared).select(
        col("member").alias("ticker"),
        "place",
        col("partner").alias("peer_ticker"),
        col("group").alias("industry"),
        col("shared").alias("shared_minutes"),
        "correlation",
    )


def cluster_correlated_tickers(
    minute_bars: DataFrame, peers: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Cluster tickers into connected components, with an edge between peers correlated at or above ``threshold``."""
    correlated_pairs = peers.filter(
        F.round("correlation", RANKING_DECIMALS) >= threshold
    )
    endpoints = [
        least("ticker", "peer_ticker").alias("first"),
        greatest("ticker", "peer_ticker").alias("second"),
    ]
    edges = materialize(correlated_pairs.select(endpoints).distinct())
    degrees = (
        edges.select(explode(array("first", "second")).alias("node"))
        .groupBy("node")
        .count()
    )
    clusters = connected_components(minute_bars.select("ticker").distinct(), edges)
    return lookup(clusters, degrees, "node").select(
        col("node").alias("ticker"),
        col("component").alias("cluster_id"),
        col("size").alias("cluster_size"),
        zeroifnull("count").alias("neighbours"),
    )


def group_tickers_by_issuer(snapshots: DataFrame) -> DataFrame:
    """Group tickers transitively connected by a shared company name or website, including in historical snapshots."""
    raw_identifiers = snapshots.dropna(subset="ticker").unpivot(
        "ticker", ["company_name", "website"], "kind", "text"
    )
    identifiers = materialize(
        raw_identifiers.withColumn("text", lower(trim("text"))).distinct()
    )
    # Link all tickers that share an identifier to one hub ticker, which connects them with just one edge each.
    hubs = (
        identifiers.filter(col("text") != "")
        .groupBy("kind", "text")
        .agg(F.min("ticker").alias("hub"))
    )
    edges = lookup(identifiers, hubs, ["kind", "text"], "inner").select("ticker", "hub")
    return connected_components(identifiers.select("ticker").distinct(), edges).toDF(
        "ticker", "issuer_id", "listings"
    )
