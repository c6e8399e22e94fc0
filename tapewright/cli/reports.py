"""Read-only commands for running reports on lake tables and named queries."""

import inspect
from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from tapewright.analytics import candles, daily, sectors
from tapewright.audits import coverage
from tapewright.catalog import Query, get_named_queries
from tapewright.cli.options import (
    DATA_OPTION,
    LAKE_OPTIONS,
    Command,
    require_populated_lake,
    get_lake,
    option,
)

# Each report takes the price staging and company dimension DataFrames.
REPORTS = {
    "daily_candles": lambda prices, _: candles.daily_candles(prices),
    "daily_returns": lambda prices, _: daily.daily_returns(prices),
    "market_breadth": lambda prices, _: daily.market_breadth(prices),
    "bar_gaps": lambda prices, _: coverage.bar_gaps(prices),
    "latest_quote_board": daily.latest_quote_board,
    "top_movers_by_sector": lambda prices, dimension: sectors.rank_top_movers(
        daily.daily_returns(prices), dimension
    ),
    "sector_index": lambda prices, dimension: sectors.sector_index(
        daily.daily_returns(prices), dimension
    ),
    "turnover_rollup": sectors.turnover_rollup,
    "orphan_price_tickers": coverage.orphan_price_tickers,
}


def report(spark: SparkSession, options: Namespace) -> None:
    """Compute a report from a lake's published tables, without reading the raw logs."""
    lake = get_lake(spark, options)
    _write_or_show(
        REPORTS[options.name](
            lake.price_staging.published(), lake.dimension.published()
        ),
        options.output,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over a lake's raw logs, staging tables and marts."""
    require_populated_lake(spark, options).register_views()
    _write_or_show(spark.sql(options.statement), options.output)


def queries(_spark: None, _options: Namespace) -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a data directory."""
    query_kwargs = {"model_path": options.model_path} if options.model_path else {}
    if query_kwargs and "model_path" not in inspect.signature(options.name).parameters:
        raise ValueError(f"{options.name.__name__} has no model to keep")
    _write_or_show(options.name(spark, options.data, **query_kwargs), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _named_query(name: str) -> Query:
    if name not in get_named_queries():
        raise ArgumentTypeError(
            f'there is no query {name!r}, the command "queries" lists them'
        )
    return get_named_queries()[name]


_OUTPUT_OPTION = option(
    "--output",
    metavar="DIR",
    help="a new folder for the result as Parquet (default: show its top)",
)
_MODEL_PATH_OPTION = option(
    "--model-path",
    metavar="DIR",
    help="a new folder in which to keep the model that a query fits",
)

COMMANDS = (
    Command(report, (option("name", choices=REPORTS), *LAKE_OPTIONS, _OUTPUT_OPTION)),
    Command(sql, (option("statement"), *LAKE_OPTIONS, _OUTPUT_OPTION)),
    Command(queries, needs_spark=False),
    Command(
        query,
        (
            option("name", type=_named_query),
            DATA_OPTION,
            _OUTPUT_OPTION,
            _MODEL_PATH_OPTION,
        ),
    ),
)
