"""Test execution plan properties that determine cost at scale, where small data would hide a regression."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, when

from tapewright.analytics import queries as analytics
from tapewright.audits import queries as audits
from tapewright.lake import Lake
from tapewright.models import marts, prices, views
from tapewright.operators import sizing
from tapewright.operators.joins import lookup
from tapewright.plans.staging import price_staging
from tapewright.session import (
    SCALE_SETTINGS,
    SHORT_SPLIT,
    SPLIT_SETTING,
    short_scan_tasks,
)
from tapewright.sources import datasets
from tapewright.sources.folders import Folder
from tapewright.sources.tables import FEW_DAYS_THRESHOLD, Table
from tests.building import at, frame, tick


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def max_shuffle_rows(df: DataFrame) -> float:
    """Return the largest row count of any shuffle stage. Call ``get_final_plan`` first to execute the query."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(
        map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)),
        default=0,
    )


@pytest.fixture
def plain_session(spark) -> SparkSession:
    """Return a session without the library's settings, simulating one supplied by a user."""
    session = spark.newSession()
    for key in SCALE_SETTINGS:
        session.conf.unset(key)
    return session


@pytest.fixture
def scaled_down(plain_session) -> SparkSession:
    """Return a session with lowered size thresholds, so Spark plans a few megabytes as it would terabytes."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    for key, value in settings.items():
        plain_session.conf.set(key, value)
    return plain_session


def test_price_staging_parses_once_in_jvm_and_deduplicates_before_single_shuffle(
    spark, small_dir
):
    plan = get_final_plan(views.price_staging(spark, small_dir))
    assert (
        count_shuffles(plan) == 1
        and plan.count("from_json(StructField(Open,DoubleType") == 1
        and "Python" not in plan
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_price_staging_precomputes_sort_keys_to_avoid_reevaluation(spark, small_dir):
    sort_keys = re.findall(
        r"Sort \[(.*)\]", get_final_plan(views.price_staging(spark, small_dir))
    )
    assert sort_keys and "(" not in "".join(sort_keys)


def test_get_latest_ticks_shuffles_each_side_once_and_prunes_stored_key(
    scaled_down, tmp_path
):
    lake = Lake(scaled_down, str(tmp_path))
    raw_ticks = [
        (tick(f"T{i}", "02-03 14:30", 1.0), at("02-03 15:00")) for i in range(50)
    ]
    lake.raw_prices.append(frame(scaled_down, datasets.RAW_SCHEMA, raw_ticks), "first")
    price_staging(lake).refresh()
    plan = get_final_plan(
        prices.get_latest_ticks(
            prices.parse_ticks(lake.raw_prices.read()), lake.price_staging.read()
        )
    )
    assert count_shuffles(plan) == 2 and "transaction_id:string" not in plan


def test_upsert_across_many_partitions_shuffles_only_candidate_matches(
    scaled_down, tmp_path
):
    partition_date = date_from_unix_date(
        (col("id") % (FEW_DAYS_THRESHOLD + 1)).cast("int")
    )
    table = Table(
        Folder(scaled_down, str(tmp_path / "table")),
        "id bigint",
        ["id"],
        partition_date,
    )
    table.overwrite(scaled_down.range(10_000))
    with patch.object(Table, "replace", autospec=True) as mock_replace:
        table.upsert(scaled_down.range(100))
    target, merged_df, _ = mock_replace.call_args.args
    output_df = target._filed(merged_df)
    get_final_plan(output_df)
    plan = scaled_down._jvm.PythonSQLUtils.explainString(
        output_df._jdf.queryExecution(), "formatted"
    )
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))
        < 1_000
    )
    assert output_df.count() == 10_000


def test_short_scan_tasks_restores_config_and_preserves_explicit_split_size(
    plain_session,
):
    with pytest.raises(ZeroDivisionError), short_scan_tasks(plain_session):
        assert plain_session.conf.get(SPLIT_SETTING) == SHORT_SPLIT
        raise ZeroDivisionError
    assert plain_session.conf.get(SPLIT_SETTING, None) is None
    plain_session.conf.set(SPLIT_SETTING, "1g")
    with short_scan_tasks(plain_session):
        assert plain_session.conf.get(SPLIT_SETTING) == "1g"
    assert plain_session.conf.get(SPLIT_SETTING) == "1g"


def test_small_dimension_is_broadcast(spark, small_dir):
    fact_df = marts.fact_stock_prices(
        views.price_staging(spark, small_dir), views.dimension(spark, small_dir)
    )
    assert "BroadcastHashJoin" in get_final_plan(fact_df)


def test_large_lookup_uses_skew_join_instead_of_broadcast(scaled_down):
    id_col = col("id")
    df = scaled_down.range(300_000, numPartitions=8).withColumn(
        "key", when(id_col % 3 == 0, 0).otherwise(id_col)
    )
    plan = get_final_plan(lookup(df, df.groupBy("key").count(), "key"))
    assert "Broadcast" not in plan and "skew=true" in plan


def test_high_water_mark_filter_is_pushed_down_to_parquet(spark, small_dir, tmp_path):
    df = Lake(spark, str(tmp_path), archive=small_dir).raw_prices.between(
        at("02-19 00:00"), None
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(ingestion_time", get_final_plan(df)
    )


def test_timestamps_are_written_as_int64_for_statistics_in_plain_session(
    plain_session, small_dir, tmp_path
):
    price_staging(Lake(plain_session, str(tmp_path), archive=small_dir)).refresh()
    schema = pq.read_metadata(next(tmp_path.glob("staging/*/*/*.parquet"))).schema
    assert [
        column.physical_type for column in schema if column.name == "ingestion_time"
    ] == ["INT64"]


@pytest.mark.parametrize(
    "query", [audits.topic_raw_reconciliation, audits.staged_file_overlap]
)
def test_reconciliation_prefilters_raw_log_before_shuffle(spark, small_dir, query):
    lines = (
        query(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    scan_index = next(
        i for i, line in enumerate(lines) if "FileScan parquet [record_content" in line
    )
    shuffle_index = max(
        i for i, line in enumerate(lines[:scan_index]) if "- Exchange " in line
    )
    assert any(
        "BroadcastHashJoin" in line and "_word" in line
        for line in lines[shuffle_index:scan_index]
    )


def test_ingestion_gap_audit_prunes_record_content(spark, small_dir):
    assert "record_content" not in get_final_plan(
        audits.loading_outages(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.resample_bars,
        analytics.filled_price_grid,
        analytics.running_vwap,
        analytics.realized_volatility,
    ],
)
def test_intraday_queries_use_single_shuffle(spark, small_dir, query):
    assert count_shuffles(get_final_plan(query(spark, small_dir))) == 1


@pytest.mark.parametrize(
    "query",
    [
        analytics.moving_average_bands,
        analytics.volume_spikes,
        analytics.macd_signal,
        analytics.max_drawdown,
    ],
)
def test_multi_day_queries_scan_once_without_sorting_full_ticker_history(
    spark, small_dir, query
):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(
        r"windowspecdefinition\(ticker#\d+, (bar_time|position)#", plan
    )


def test_scan_is_repartitioned_only_when_cores_would_be_idle(
    spark, large_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "LEAST_SPLIT_BYTES", 2**30)
    assert datasets.price_log(spark, large_dir).rdd.getNumPartitions() >= min(
        spark.sparkContext.defaultParallelism, 8
    )
    monkeypatch.setattr(sizing, "LEAST_SPLIT_BYTES", 2**10)
    assert count_shuffles(get_final_plan(datasets.price_log(spark, large_dir))) == 0
