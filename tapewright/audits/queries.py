"""Named queries that audit the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.audits import contents, coverage, reconciliation, traffic, versions
from tapewright.lake import create_temp_lake
from tapewright.models import views
from tapewright.models.prices import screen_ticks
from tapewright.sources import datasets


def resent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bars in the raw log and summarize how their versions differ."""
    return versions.find_duplicate_bars(views.ticks(spark, data_dir))


def zeroed_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose valid close was overwritten with 0 by an empty or unparseable resend."""
    return versions.find_zeroed_prices(views.ticks(spark, data_dir))


def bar_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar finalization latency per trade date, to determine how long the daily run should wait."""
    return versions.compute_finalization_latency(views.ticks(spark, data_dir))


def offset_shifted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars staged at the wrong time, and often double-counted, because staging drops their UTC offset."""
    return versions.find_offset_shifted_bars(views.ticks(spark, data_dir))


def raw_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw tick counts against rejected, superseded and staged rows to detect silent data loss."""
    return versions.reconcile_raw_row_counts(
        screen_ticks(datasets.price_log(spark, data_dir))
    )


def daily_merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the high-water mark, insert count and update count of each daily incremental price run."""
    return versions.simulate_daily_merges(views.ticks(spark, data_dir))


def orphan_price_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with bars but no company record, suggesting a match where only the spelling differs."""
    return coverage.orphan_price_tickers(
        views.price_staging(spark, data_dir), views.dimension(spark, data_dir)
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each known symbol is tracked, has a company record and has fresh prices."""
    prices = views.price_staging(spark, data_dir)
    companies = views.company_staging(spark, data_dir)
    return coverage.audit_symbol_coverage(
        datasets.tracked_symbols(spark, data_dir), prices, companies
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps of five minutes or more in price staging."""
    return coverage.bar_gaps(views.price_staging(spark, data_dir))


def topic_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic against the raw log to find lost, duplicated or pending messages."""
    return reconciliation.reconcile_topic(
        datasets.tick_messages(spark, data_dir), datasets.price_log(spark, data_dir)
    )


def staged_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each staged file that are already in a raw log or an earlier upload, before loading it."""
    raw_logs = datasets.price_log(spark, data_dir), datasets.company_log(
        spark, data_dir
    )
    return reconciliation.compute_staged_file_overlap(
        datasets.staged_lines(spark, data_dir), *raw_logs
    )


def provider_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged live bars against the provider's final bars, per ticker and day."""
    staging = views.price_staging(spark, data_dir)
    return reconciliation.reconcile_provider(
        staging, datasets.minute_bars(spark, data_dir)
    )


def raw_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on both feeds, before deduplication masks any issues."""
    return contents.run_raw_layer_checks(
        views.ticks(spark, data_dir), views.snapshots(spark, data_dir)
    )


def tick_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing or unparseable tick values, which silently default to 0, per day and measure."""
    return contents.profile_tick_fields(datasets.price_log(spark, data_dir))


def company_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of the schemaless company documents, and when each appeared or disappeared."""
    return contents.profile_company_keys(datasets.company_log(spark, data_dir))


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider bars with missing or invalid values."""
    return contents.find_bar_rule_violations(datasets.minute_bars(spark, data_dir))


def ingestion_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order ticks in the raw log, per load hour."""
    return traffic.compute_ingestion_lateness(views.ticks(spark, data_dir))


def loading_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ingestion gaps longer than 15 minutes in the raw price log."""
    return traffic.detect_ingestion_gaps(datasets.price_log(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from poll to raw table."""
    return traffic.estimate_lag_quantiles(views.ticks(spark, data_dir))


def heavy_hitter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 0.2% of the raw log."""
    return traffic.find_heavy_hitters(views.ticks(spark, data_dir))


def approx_daily_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable sketches per load date and use them to estimate distinct ticker and bar counts."""
    table = traffic.get_sketch_table(create_temp_lake(spark))
    table.replace(traffic.daily_sketches(views.ticks(spark, data_dir)))
    return traffic.estimate_daily_cardinality(table.read())
