"""Parse raw company records into typed snapshots, current records and SCD Type 2 history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    max_by,
    min_by,
    struct,
    when,
)

from tapewright.functions.documents import is_json_object_fast
from tapewright.functions.evaluation import unpack_struct
from tapewright.functions.numbers import (
    has_ambiguous_rounding,
    parse_double,
    parse_integer,
)
from tapewright.functions.times import HOUR, floor_timestamp, parse_instant
from tapewright.operators.rows import (
    fail_on_bad_records,
    latest_per_key,
    split_bad_records,
)
from tapewright.operators.series import Series, number_runs

# Maps each attribute column to its key in the company JSON document.
ATTRIBUTE_KEYS = {
    "company_name": "longName",
    "sector": "sector",
    "industry": "industry",
    "market_cap": "marketCap",
    "currency": "currency",
    "website": "website",
}
ATTRIBUTES = tuple(ATTRIBUTE_KEYS)
# Market cap changes daily, so it is excluded from SCD change detection.
VERSIONED_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name != "market_cap")

# Deduplication order: the snapshot with the highest values is kept for each ticker.
SNAPSHOT_ORDER = ("ingestion_time", "extracted_at", *ATTRIBUTES)

SNAPSHOT_COLUMNS = ("ticker", *ATTRIBUTES, "extracted_at", "ingestion_time")


def screen_companies(raw: DataFrame) -> DataFrame:
    """Parse and validate raw company records, adding typed fields and a rejection ``reason`` (null if valid)."""
    payload_schema = ", ".join(f"{key} string" for key in ATTRIBUTE_KEYS.values())
    envelope = from_json(
        "record_content",
        f"ticker string, extracted_at string, raw_data struct<{payload_schema}>",
    )
    parsed_df = raw.select("*", unpack_struct(envelope))
    raw_values = {name: col("raw_data")[key] for name, key in ATTRIBUTE_KEYS.items()}
    typed_df = parsed_df.withColumns(
        raw_values
        | {
            "market_cap": _parse_market_cap(raw_values["market_cap"]),
            "extracted_at": parse_instant(col("extracted_at")),
        }
    )
    reason = when(
        ~is_json_object_fast(col("record_content"), col("ticker")), "not_object"
    ).when(
        raw_values["market_cap"].isNotNull() & col("market_cap").isNull(),
        "unreadable_market_cap",
    )
    return typed_df.withColumn("reason", reason).drop("raw_data")


def parse_companies(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows from ``screen_companies``. If ``strict``, an invalid row fails the job."""
    validated_df = screen_companies(raw)
    valid_df = (
        fail_on_bad_records(validated_df, "record_content")
        if strict
        else split_bad_records(validated_df).accepted
    )
    return valid_df.select(*SNAPSHOT_COLUMNS)


def get_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot for each ticker, without filling its nulls from older snapshots."""
    return latest_per_key(
        snapshots_df.select(*SNAPSHOT_COLUMNS), ["ticker"], SNAPSHOT_ORDER
    )


def get_latest_snapshots_per_load(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot for each non-null ticker and ``ingestion_time``."""
    return latest_per_key(
        snapshots_df.dropna(subset="ticker"),
        ["ticker", "ingestion_time"],
        SNAPSHOT_ORDER,
    )


def stg_company_info(raw: DataFrame) -> DataFrame:
    """Build the company staging table, with one typed row per ticker in the raw log."""
    return get_latest_snapshots(parse_companies(raw)).drop("extracted_at")


def company_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension, with one row per run of a ticker's snapshots with unchanged attributes."""
    series = Series(keys=("ticker",), block="load_hour", order="ingestion_time")
    loads_df = get_latest_snapshots_per_load(snapshots_df).withColumn(
        "load_hour", floor_timestamp("ingestion_time", HOUR)
    )
    runs_df = number_runs(loads_df, series, VERSIONED_ATTRIBUTES)
    # The snapshot that opens a version also closes the previous one, so emit it under both version numbers.
    closes_previous = col("starts_run") & (col("run_no") > 1)
    version_numbers = when(
        closes_previous, array("run_no", col("run_no") - 1)
    ).otherwise(array("run_no"))
    belongs_to_version = col("version_no") == col("run_no")
    return (
        runs_df.withColumn("version_no", explode(version_numbers.cast("array<int>")))
        .groupBy("ticker", "version_no")
        .agg(
            *(
                min_by(name, "ingestion_time").alias(name)
                for name in VERSIONED_ATTRIBUTES
            ),
            F.min("ingestion_time").alias("valid_from"),
            F.min(when(~belongs_to_version, col("ingestion_time"))).alias("valid_to"),
            count_if(belongs_to_version).alias("snapshots"),
        )
    )


def get_last_known_values(snapshots_df: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null value per attribute, and how many were filled from older snapshots."""
    sort_key = struct(*SNAPSHOT_ORDER)
    last_known_df = (
        snapshots_df.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(
            *(
                max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
                for name in ATTRIBUTES
            ),
            F.max(sort_key).alias("latest"),
        )
    )
    filled_count = sum(
        (col("latest")[name].isNull() & col(name).isNotNull()).cast("int")
        for name in ATTRIBUTES
    )
    return last_known_df.select(
        "ticker", *ATTRIBUTES, filled_count.alias("filled_fields")
    )


def _parse_market_cap(raw_value: Column) -> Column:
    """Parse market cap as a long. Fractional JSON numbers go through a double, so reparse if rounding is ambiguous."""
    key = ATTRIBUTE_KEYS["market_cap"]
    exact_value = from_json("record_content", f"raw_data struct<{key} decimal(38,0)>")[
        "raw_data"
    ][key].try_cast("long")
    return coalesce(
        when(has_ambiguous_rounding(parse_double(raw_value)), exact_value),
        parse_integer(raw_value),
    )
