"""Audits of how staging resolves bar versions, computed from typed ticks before deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from tapewright.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    utc_date,
    utc_instant,
)
from tapewright.models.prices import (
    BAR_KEY,
    MEASURES,
    VERSION_ORDER,
    bar_key_columns,
    trade_date,
    transaction_id,
)
from tapewright.operators.joins import lookup
from tapewright.operators.rows import latest_per_key, top_per_key
from tapewright.sources.scratch import materialize

FINALIZATION_THRESHOLDS = {
    "within_two_minutes": 2 * MINUTE,
    "within_one_hour": HOUR,
    "within_one_day": DAY,
}


def find_duplicate_bars(ticks: DataFrame) -> DataFrame:
    """Return bars that occur more than once, with their version count, load count and close price range."""
    valid_close = when(col("close_price") > 0, col("close_price"))
    metrics = {
        "copies": count("*"),
        "versions": count_distinct(*MEASURES),
        "loads": count_distinct("ingestion_time"),
        "first_ingested": F.min("ingestion_time"),
        "last_ingested": F.max("ingestion_time"),
        "min_close": F.min(valid_close),
        "max_close": F.max(valid_close),
    }
    bars = ticks.groupBy(bar_key_columns()).agg(
        F.min("trade_timestamp").alias("trade_timestamp"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return bars.filter(col("copies") > 1).select(transaction_id("bar_ticker"), *metrics)


def find_zeroed_prices(ticks: DataFrame) -> DataFrame:
    """Return bars staged with a close of 0 despite having a tick with a positive close, with the overwritten value."""
    version = struct(*VERSION_ORDER, "ticker")
    has_valid_close = col("close_price") > 0
    bars = ticks.groupBy(bar_key_columns()).agg(
        F.max(version).alias("staged"),
        F.max(when(has_valid_close, version)).alias("lost"),
        count_if(has_valid_close).alias("priced_ticks"),
    )
    zeroed = bars.filter((col("staged.close_price") == 0) & (col("priced_ticks") > 0))
    return zeroed.select("staged.*", "lost", "priced_ticks").select(
        transaction_id(),
        "ticker",
        "trade_timestamp",
        col("ingestion_time").alias("zeroed_at"),
        col("lost.close_price").alias("lost_close"),
        col("lost.ingestion_time").alias("lost_ingestion_time"),
        "priced_ticks",
    )


def compute_finalization_latency(ticks: DataFrame) -> DataFrame:
    """Count the bars that reached their final values within each of ``FINALIZATION_THRESHOLDS``, per trade date.

    Latency runs from the bar time to the ingestion of the first tick after which the values no longer change. If the
    values change and later revert, the bar is only final from the revert. The result shows how long a job must wait
    for its output to be stable.
    """
    valid_ticks = ticks.dropna(subset=["ticker", "trade_time", "trade_timestamp"])
    ingestion_delay = seconds_between("trade_time", "ingestion_time").alias("wait")
    sort_key = struct("ingestion_time", "processing_time", *MEASURES).alias("rank")
    ranked = materialize(
        valid_ticks.select(
            *bar_key_columns(),
            trade_date().alias("trade_date"),
            sort_key,
            ingestion_delay,
        )
    )
    measure_columns = [f"rank.{name}" for name in MEASURES]
    versions = ranked.groupBy(*BAR_KEY, *measure_columns).agg(
        F.max("rank").alias("last_seen")
    )
    previous_versions = top_per_key(versions, BAR_KEY, [desc("last_seen")], 2).filter(
        col("place") == 2
    )
    with_previous = lookup(
        ranked, previous_versions.select(*BAR_KEY, "last_seen"), list(BAR_KEY)
    )
    final_ticks = with_previous.filter(
        col("last_seen").isNull() | (col("rank") > col("last_seen"))
    )
    latencies = final_ticks.groupBy(*BAR_KEY, "trade_date").agg(
        F.min("wait").alias("wait")
    )
    latency = col("wait")
    finalized_counts = (
        count_if(latency <= limit.total_seconds()).alias(name)
        for name, limit in FINALIZATION_THRESHOLDS.items()
    )
    return latencies.groupBy("trade_date").agg(
        count("*").alias("bars"),
        *finalized_counts,
        F.max(latency).alias("longest_wait"),
    )


def find_offset_shifted_bars(ticks: DataFrame) -> DataFrame:
    """Return bars staged at the wrong time because the UTC offset of their ``event_time`` was dropped.

    ``shift_minutes`` is the correct UTC time minus the staged time. ``has_twin`` is true if staging also has a bar
    for the ticker at the correct time, in which case that minute is double-counted.
    """
    valid_ticks = ticks.dropna(subset=["ticker", "trade_timestamp"]).select(
        "*", *bar_key_columns()
    )
    bars = materialize(
        latest_per_key(valid_ticks, BAR_KEY, VERSION_ORDER).select(
            "ticker", "trade_timestamp", "trade_time"
        )
    )
    staged_time = utc_instant(col("trade_timestamp"))
    staged_keys = bars.select(
        "ticker", staged_time.alias("trade_time"), lit(True).alias("has_twin")
    )
    shifted = bars.filter(col("trade_time") != staged_time).join(
        staged_keys, ["ticker", "trade_time"], "left"
    )
    return shifted.select(
        transaction_id(),
        "ticker",
        "trade_timestamp",
        (seconds_between(staged_time, "trade_time") / MINUTE.total_seconds())
        .cast("int")
        .alias("shift_minutes"),
        isnotnull("has_twin").alias("has_twin"),
    )


def reconcile_raw_row_counts(screened_ticks: DataFrame) -> DataFrame:
    """Count the rows from ``screen_ticks`` as ``rejected``, ``superseded`` or ``staged``, per load date."""
    # Rejected rows get a null bar key, so the first aggregation collapses them into one row per day.
    bar_key = when(col("reason").isNull(), struct(*bar_key_columns()))
    daily_bar_counts = screened_ticks.groupBy(
        bar_key.alias("bar"), utc_date("ingestion_time").alias("load_date")
    ).count()
    is_valid = col("bar").isNotNull()
    total_count = F.sum("count")
    valid_count = F.sum(when(is_valid, col("count")).otherwise(0))
    staged_count = count_if(is_valid & (col("load_date") == col("last_day")))
    return (
        daily_bar_counts.withColumn(
            "last_day", F.max("load_date").over(Window.partitionBy("bar"))
        )
        .groupBy("load_date")
        .agg(
            total_count.alias("raw_rows"),
            (total_count - valid_count).alias("rejected"),
            (valid_count - staged_count).alias("superseded"),
            staged_count.alias("staged"),
        )
    )


def simulate_daily_merges(ticks: DataFrame) -> DataFrame:
    """Count the rows an incremental merge at the end of each load date would read, insert and update."""
    daily_bar_counts = ticks.groupBy(
        *bar_key_columns(), utc_date("ingestion_time").alias("run_date")
    ).agg(count("*").alias("ticks"), F.max("ingestion_time").alias("last_load"))
    is_first_day = col("run_date") == F.min("run_date").over(
        Window.partitionBy(*BAR_KEY)
    )
    runs = (
        daily_bar_counts.withColumn("is_new", is_first_day)
        .groupBy("run_date")
        .agg(
            F.max("last_load").alias("mark_after"),
            F.sum("ticks").alias("rows_read"),
            count_if("is_new").alias("inserted"),
            count_if(~col("is_new")).alias("updated"),
        )
    )
    # An unpartitioned window is safe here: only one row per day remains.
    date_window = Window.orderBy("run_date")
    return runs.select(
        "run_date",
        lag("mark_after").over(date_window).alias("mark_before"),
        "mark_after",
        "rows_read",
        "inserted",
        "updated",
        F.sum("inserted").over(date_window).alias("table_rows"),
    )
