"""Data profiling and validation for the raw documents and the provider's bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    from_json,
    greatest,
    is_variant_null,
    isnull,
    least,
    try_parse_json,
    try_variant_get,
    when,
)

from tapewright.functions.documents import json_type
from tapewright.functions.evaluation import unpack_struct
from tapewright.functions.numbers import finite_or_null, is_finite, parse_double
from tapewright.functions.times import utc_date
from tapewright.models.prices import MEASURE_KEYS, MEASURES, PRICES, transaction_id
from tapewright.operators.checks import NotNull, Relationship, Unique, run_checks
from tapewright.sources.scratch import materialize

RAW_CHECKS = (
    Unique("ticks", "transaction_id"),
    NotNull("ticks", "trade_timestamp"),
    NotNull("ticks", "ticker"),
    Relationship("ticks", "ticker", parent="companies", parent_column="ticker"),
    Unique("companies", "ticker"),
    NotNull("companies", "ticker"),
)
VALUE_KINDS = ("missing", "null", "number", "numeric_text", "unusable")


def run_raw_layer_checks(ticks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Run ``RAW_CHECKS``. The checked columns are materialized first, so each log is parsed only once."""
    tables = {
        "ticks": materialize(ticks.select("ticker", "trade_timestamp")).select(
            "*", transaction_id()
        ),
        "companies": materialize(snapshots.select("ticker")),
    }
    return run_checks(RAW_CHECKS, tables)


def profile_tick_fields(raw: DataFrame) -> DataFrame:
    """Count missing, null, numeric, numeric-string and unusable values per load date and measure."""
    keys = list(MEASURE_KEYS.values())
    parsed_ticks = raw.select(
        "*",
        unpack_struct(
            from_json("record_content", ", ".join(f"{key} double" for key in keys))
        ),
    )
    # Reparse only the ticks that lack a numeric measure, to classify their raw values.
    is_complete = is_finite(sum(map(col, keys))).eqNullSafe(True)
    ticks = parsed_ticks.withColumn(
        "document", try_parse_json(when(~is_complete, col("record_content")))
    )
    pattern_counts = ticks.groupBy(
        utc_date("ingestion_time").alias("load_date"), *map(_classify_value, keys)
    ).count()
    kind_counts = (
        F.sum(when(col("kind") == kind, col("count")).otherwise(0))
        for kind in VALUE_KINDS
    )
    return (
        pattern_counts.unpivot(["load_date", "count"], keys, "field", "kind")
        .groupBy("load_date", "field")
        .agg(
            *(
                count.alias(f"{kind}_count")
                for kind, count in zip(VALUE_KINDS, kind_counts)
            )
        )
    )


def _classify_value(key: str) -> Column:
    value = try_variant_get("document", f"$.{key}", "variant")
    return (
        when(is_finite(key), "number")
        .when(value.isNull(), "missing")
        .when(is_variant_null(value), "null")
        .when(parse_double(value.cast("string")).isNotNull(), "numeric_text")
        .otherwise("unusable")
        .alias(key)
    )


def profile_company_keys(raw: DataFrame) -> DataFrame:
    """Profile company documents by key and JSON value type, with counts and first and last seen times."""
    envelope = from_json(
        "record_content", "ticker string, raw_data map<string,variant>"
    )
    entries = raw.select("ingestion_time", unpack_struct(envelope)).select(
        "ingestion_time", "ticker", explode("raw_data").alias("key_name", "value")
    )
    return entries.groupBy("key_name", json_type(col("value")).alias("value_type")).agg(
        F.count("*").alias("documents"),
        count_distinct("ticker").alias("tickers"),
        F.min("ingestion_time").alias("first_seen"),
        F.max("ingestion_time").alias("last_seen"),
    )


def find_bar_rule_violations(minute_bars: DataFrame) -> DataFrame:
    """Return one row per provider bar and violated rule. A comparison with a missing value is not a violation."""
    high = col("high_price")
    low = col("low_price")
    open_close_cols = ("open_price", "close_price")
    null_count = sum(isnull(name).cast("int") for name in MEASURES)
    rules = {
        "empty_bar": null_count == len(MEASURES),
        "partial_bar": null_count.between(1, len(MEASURES) - 1),
        "price_not_positive": least(*PRICES) <= 0,
        "negative_volume": col("volume") < 0,
        "high_below_low": high < low,
        "outside_range": (greatest(*open_close_cols) > high)
        | (least(*open_close_cols) < low),
    }
    violated_rule = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    bars = minute_bars.withColumns(
        {name: finite_or_null(col(name)) for name in MEASURES}
    )
    # Deduplicate last, so that only the violations are shuffled.
    return (
        bars.select("ticker", "bar_time", violated_rule.alias("rule_name"))
        .dropna(subset="rule_name")
        .distinct()
    )
