"""Reports by sector, industry and currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, grouping, percentile_approx, product, when

from tapewright.functions.times import utc_date
from tapewright.models.prices import filter_priced_bars
from tapewright.operators.joins import lookup
from tapewright.operators.rows import top_per_key

INDEX_BASE = 100
TAIL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / TAIL_ACCURACY.
TAIL_ACCURACY = 5_000


def rank_top_movers(
    daily_returns: DataFrame, dimension: DataFrame, count: int = 3
) -> DataFrame:
    """Rank the top ``count`` gainers and losers per sector and day."""
    daily_return = col("daily_return")
    companies = dimension.dropna(subset="sector").select(
        "ticker", "company_name", "sector"
    )
    movers = lookup(
        daily_returns.filter(daily_return != 0), companies, "ticker", "inner"
    )
    movers_with_side = movers.withColumn(
        "side", when(daily_return > 0, "gainer").otherwise("loser")
    )
    group_keys = ["trade_date", "sector", "side"]
    top_movers = top_per_key(
        movers_with_side, group_keys, [F.abs(daily_return).desc(), asc("ticker")], count
    )
    return top_movers.select(
        *group_keys, "place", "ticker", "company_name", "close_price", "daily_return"
    )


def sector_index(daily_returns: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute a daily index per sector and currency, weighted by market capitalisation."""
    weight = col("weight")
    companies = dimension.select(
        "ticker", "sector", "currency", col("market_cap").cast("double").alias("weight")
    )
    eligible_companies = companies.dropna().filter(weight > 0)
    constituents = lookup(
        daily_returns.dropna(subset="daily_return"),
        eligible_companies,
        "ticker",
        "inner",
    )
    index_returns = constituents.groupBy("sector", "currency", "trade_date").agg(
        F.count("*").alias("members"),
        (F.sum(weight * col("daily_return")) / F.sum(weight)).alias("index_return"),
        (F.max(weight) / F.sum(weight)).alias("top_weight"),
    )
    running_window = Window.partitionBy("sector", "currency").orderBy("trade_date")
    return index_returns.withColumn(
        "index_level",
        INDEX_BASE * product(1 + col("index_return")).over(running_window),
    )


def turnover_rollup(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate daily traded volume and value by industry, with subtotals by sector and by currency."""
    daily_totals = (
        filter_priced_bars(staging)
        .filter(col("volume") > 0)
        .groupBy("ticker", "trade_date")
        .agg(
            F.count("*").alias("bar_count"),
            F.sum(col("volume").cast("decimal(19,0)")).alias("volume"),
            F.sum(col("close_price") * col("volume")).alias("turnover"),
        )
    )
    enriched_totals = lookup(
        daily_totals,
        dimension.select("ticker", "currency", "sector", "industry"),
        "ticker",
    )
    rollup_keys = ["trade_date", "currency", "sector", "industry"]
    level = when(grouping("sector") == 1, "currency").when(
        grouping("industry") == 1, "sector"
    )
    measures = ["bar_count", "volume", "turnover"]
    rollup = enriched_totals.groupingSets(
        [rollup_keys, rollup_keys[:3], rollup_keys[:2]], *rollup_keys
    ).agg(
        level.otherwise("industry").alias("group_level"),
        F.count("*").alias("tickers"),
        *(F.sum(name).alias(name) for name in measures),
    )
    report = rollup.select(
        "trade_date", "group_level", *rollup_keys[1:], "tickers", *measures
    )
    return report.withColumn("volume", col("volume").try_cast("long"))


def estimate_sector_tail_returns(
    minute_returns: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Estimate tail quantiles of one-minute returns per sector and day. Unknown sectors form one group."""
    returns = lookup(minute_returns, dimension.select("ticker", "sector"), "ticker")
    quantiles = percentile_approx(
        "log_return", list(TAIL_QUANTILES.values()), TAIL_ACCURACY
    )
    return returns.groupBy("sector", utc_date("bar_time").alias("trade_date")).agg(
        F.count("*").alias("return_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(TAIL_QUANTILES)),
    )
