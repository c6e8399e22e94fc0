"""Test that each stream's final state matches its reference SQL despite failures and out-of-order batches."""

import json
import os
from datetime import UTC, datetime, timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tapewright import catalog
from tapewright.sources import live
from tapewright.sources.datasets import MESSAGE_SCHEMA, RAW_SCHEMA
from tapewright.sources.topics import TextTopic
from tapewright.streaming import changes, current, landing, monitors, queries
from tapewright.streaming.replay import Archive, replay
from tests.building import at, tick, collect_tuples, naive_datetime
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import retry_with_injected_failures
from tests.test_execution_plans import get_final_plan, max_shuffle_rows

ORDER_DEPENDENT_STREAMS = ["stream_drop_resends", "stream_price_jump_alerts"]
ORDER_INDEPENDENT_STREAMS = [
    "land_tick_stream",
    "stream_latest_prices",
    "stream_five_minute_candles",
    "stream_company_dimension",
    "stream_enriched_ticks",
    "stream_feed_sessions",
    "stream_topic_health",
    "stream_overdue_messages",
]
# These streams accumulate onto existing state, so a batch compacted before its replay would be double-counted.
STATEFUL_STREAMS = [
    "stream_drop_resends",
    "stream_feed_sessions",
    "stream_topic_health",
]


@pytest.mark.parametrize("name", ORDER_DEPENDENT_STREAMS + ORDER_INDEPENDENT_STREAMS)
def test_stream_recovers_from_mid_batch_failure(spark, odd_dir, monkeypatch, name):
    first, second = (0, 1) if name in ORDER_DEPENDENT_STREAMS else (1, 0)

    def replay_with_failures(start_query, *archives):
        def process_available():
            start_query(*(archive.stream() for archive in archives)).awaitTermination()

        for archive in archives:
            archive.release(first)
        process_available()
        for archive in archives:
            archive.release(second)
        assert retry_with_injected_failures(process_available) >= 1

    monkeypatch.setattr(
        live, "FOLD_EVERY", 1 if name in STATEFUL_STREAMS else live.FOLD_EVERY
    )
    with patch.multiple(
        queries, replay=replay_with_failures, Archive=partial(Archive, parts=2)
    ):
        result = getattr(queries, name)(spark, odd_dir).toArrow()
    assert_same_rows(result, run_sql(catalog.load_sql_statement(name), odd_dir))


@pytest.mark.parametrize("name", ["land_tick_stream", "stream_overdue_messages"])
def test_multi_file_inputs_are_streamed_in_place(spark, odd_dir, tmp_path, name):
    for dataset in ("tick_messages.parquet", "stock_prices_json.parquet"):
        spark.read.parquet(f"{odd_dir}/{dataset}").repartition(3).write.parquet(
            str(tmp_path / dataset)
        )
    with patch.object(queries, "Archive", None):
        result = getattr(queries, name)(spark, str(tmp_path)).toArrow()
    assert_same_rows(result, run_sql(catalog.load_sql_statement(name), odd_dir))


@pytest.mark.parametrize(
    "name", ["land_tick_stream", "stream_company_dimension", "stream_overdue_messages"]
)
def test_files_modified_weeks_apart_are_not_skipped(spark, odd_dir, tmp_path, name):
    for dataset in (
        "tick_messages.parquet",
        "stock_prices_json.parquet",
        "company_info_json.parquet",
    ):
        dataset_dir = tmp_path / dataset
        spark.read.parquet(f"{odd_dir}/{dataset}").repartition(3).write.parquet(
            str(dataset_dir)
        )
        # The first file listed is streamed first, and Spark measures the age of the other files relative to it.
        for i, file in enumerate(spark.read.parquet(str(dataset_dir)).inputFiles()):
            mtime = (datetime.now(UTC) - timedelta(weeks=3 * i)).timestamp()
            os.utime(dataset_dir / file.rpartition("/")[2], (mtime, mtime))
    with patch.object(queries, "Archive", None):
        result = getattr(queries, name)(spark, str(tmp_path)).toArrow()
    assert_same_rows(result, run_sql(catalog.load_sql_statement(name), odd_dir))


@pytest.fixture
def text_topic(tmp_path) -> TextTopic:
    """Return a topic backed by three files of 10, 10 and 3 messages."""
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    for i, message_count in enumerate([10, 10, 3]):
        (topic_dir / f"{i}.json").write_text(
            f"{tick('AAA', '02-18 14:30', 1.0 + i)}\n" * message_count
        )
    return TextTopic(str(topic_dir))


def test_landing_adds_batch_ingestion_time_and_restart_is_idempotent(
    spark, lake, text_topic
):
    start_time = datetime.now(UTC).replace(microsecond=0)
    for _ in range(2):
        landing.stream_to_raw(
            text_topic.read_stream(spark, batch_size=2), lake
        ).awaitTermination()
    raw_rows = collect_tuples(
        lake.raw_prices.read(), "record_content", "ingestion_time"
    )
    assert len(raw_rows) == 23 and len(lake.raw_prices.loads()) == 2
    for document, ingestion_time in raw_rows:
        assert (
            start_time
            <= ingestion_time
            == datetime.fromisoformat(json.loads(document)["INGESTION_TIME"])
        )


def test_offset_based_job_rejects_feed_without_offsets(spark, lake, text_topic):
    with pytest.raises(StreamingQueryException, match="have offsets"):
        changes.stream_drop_resends(
            text_topic.read_stream(spark), lake
        ).awaitTermination()


def build_partitioned_feed(
    frame, messages: list[tuple[int, int, str, float]]
) -> Archive:
    rows = [
        (
            offset,
            at(f"02-18 15:0{minute}"),
            tick(ticker, f"02-18 15:0{minute}", close),
            partition,
        )
        for minute, (partition, offset, ticker, close) in enumerate(messages)
    ]
    return Archive(
        frame(f"{MESSAGE_SCHEMA}, topic_partition int", rows), "sent_at", parts=1
    )


def test_topic_keyed_by_ticker_allows_same_offset_across_partitions(frame, lake):
    feed = build_partitioned_feed(
        frame,
        [(0, 0, "AAA", 100), (1, 0, "BBB", 50), (0, 1, "AAA", 105), (1, 1, "BBB", 50)],
    )
    replay(partial(changes.stream_price_jump_alerts, lake=lake), feed)
    assert collect_tuples(
        changes.price_alerts(lake).read(), "ticker", "previous_close"
    ) == [("AAA", 100.0)]


@pytest.mark.parametrize(
    "job", [changes.stream_drop_resends, changes.stream_price_jump_alerts]
)
def test_job_fails_when_ticker_spans_partitions(frame, lake, job):
    with pytest.raises(StreamingQueryException, match="several partitions"):
        replay(
            partial(job, lake=lake),
            build_partitioned_feed(frame, [(0, 0, "AAA", 100), (1, 0, "AAA", 105)]),
        )


def test_late_tick_recomputes_only_affected_candle(spark, frame, lake):
    priced_tick = partial(tick, close=2.0, Open=2.0, High=2.0, Low=2.0)
    payloads = [
        priced_tick(ticker, f"02-18 14:{minute}")
        for ticker in "AB"
        for minute in (31, 36)
    ]
    payloads.append(priced_tick("A", "02-18 14:32"))
    messages = frame(
        MESSAGE_SCHEMA,
        [(i // 4, at("02-18 15:00"), payload) for i, payload in enumerate(payloads)],
    )
    replay(
        partial(current.stream_candles, lake=lake),
        Archive(messages, "message_offset", parts=2),
    )
    second_batch = spark.read.parquet(
        f"{current.live_candles(lake).folder.path}/recent/1"
    )
    assert collect_tuples(second_batch, "ticker", "window_start", "bar_count") == [
        ("A", naive_datetime("02-18 14:30"), 2)
    ]


def test_candle_is_deleted_when_no_priced_bars_remain(frame, lake):
    priced_tick = partial(tick, close=2.0, Open=2.0, High=2.0, Low=2.0)
    payloads = [
        priced_tick("AAA", "02-18 14:31"),
        priced_tick("AAA", "02-19 14:31"),
        tick("AAA", "02-18 14:31"),
        "{}",
    ]
    messages = frame(
        MESSAGE_SCHEMA,
        [
            (offset, at(f"02-19 15:0{offset}"), payload)
            for offset, payload in enumerate(payloads)
        ],
    )
    replay(
        partial(current.stream_candles, lake=lake),
        Archive(messages, "message_offset", parts=2),
    )
    assert collect_tuples(current.live_candles(lake).read(), "window_start") == [
        (naive_datetime("02-19 14:30"),)
    ]


def test_late_tick_merges_sessions_across_midnight(frame, lake):
    times = ["02-18 23:56", "02-19 00:06", "02-19 00:11:00.000001", "02-19 00:01"]
    messages = frame(
        MESSAGE_SCHEMA,
        [(offset, at(time), tick("AAA", None)) for offset, time in enumerate(times)],
    )
    replay(
        partial(monitors.stream_feed_sessions, lake=lake),
        Archive(messages, "message_offset", parts=2),
    )
    sessions = collect_tuples(
        monitors.feed_sessions(lake).read(), "session_start", "session_end", "ticks"
    )
    assert sorted(sessions) == [
        (at(times[0]), at(times[1]), 3),
        (at(times[2]), at(times[2]), 1),
    ]


@pytest.mark.parametrize("ahead", ["feed", "log"])
def test_overdue_detection_is_independent_of_stream_arrival_order(frame, lake, ahead):
    payloads = {
        ticker: tick(ticker, "02-18 23:54", processing_time="then")
        for ticker in ("IN TIME", "LATE", "EARLY")
    }
    ingested_at = {
        "IN TIME": "02-19 00:05",
        "LATE": "02-19 00:05:00.000001",
        "EARLY": "02-18 23:54:59",
    }
    messages = [
        (offset, at("02-18 23:55"), payload)
        for offset, payload in enumerate(payloads.values())
    ]
    archives = {
        "feed": Archive(frame(MESSAGE_SCHEMA, messages), "message_offset", parts=1),
        "log": Archive(
            frame(
                RAW_SCHEMA, [(payloads[key], at(ingested_at[key])) for key in payloads]
            ),
            "ingestion_time",
            parts=1,
        ),
    }
    for name in sorted(archives, key=lambda name: name != ahead):
        archives[name].release(0)
        monitors.stream_overdue_messages(
            archives["feed"].stream(), archives["log"].stream(), lake
        ).awaitTermination()
    assert sorted(
        collect_tuples(monitors.unlanded_messages(lake).read(), "ticker")
    ) == [("EARLY",), ("LATE",)]


def test_batch_scans_each_table_once_and_shuffles_only_rows_matching_pending_messages(
    frame, lake
):
    payloads = [
        tick(f"T{i}", "02-18 14:30", processing_time="then") for i in range(400)
    ]
    # In the second batch, an old message matches a new raw record and a new message matches an old raw record.
    messages = [
        (offset, at("02-18 14:30"), payloads[i]) for offset, i in enumerate([1, 0])
    ]
    raw_rows = [
        (payload, at(f"02-18 14:3{i % 2}")) for i, payload in enumerate(payloads)
    ]
    feed = Archive(frame(MESSAGE_SCHEMA, messages), "message_offset", parts=2)
    raw_log = Archive(
        frame(RAW_SCHEMA, raw_rows + raw_rows[:100:2]), "ingestion_time", parts=2
    )
    stats_by_table = {}
    original_upsert = live.LiveTable.upsert

    def recording_upsert(table, df):
        stats_by_table[table.folder.name] = get_final_plan(df), max_shuffle_rows(df)
        original_upsert(table, df)

    with patch.object(live.LiveTable, "upsert", recording_upsert):
        replay(partial(monitors.stream_overdue_messages, lake=lake), feed, raw_log)
    plan, shuffled_rows = stats_by_table["unlanded_messages"]
    assert plan.count("FileScan") == 2 and shuffled_rows < 20
    assert monitors.unlanded_messages(lake).read().isEmpty()


def test_overdue_detection_deduplicates_and_skips_messages_without_payload_or_timestamp(
    expect,
):
    sent_at = at("02-18 14:31")
    event_time = str(at("02-18 14:30"))
    landed, lost, null_ticker = (
        tick(ticker, "02-18 14:30", processing_time="then")
        for ticker in ("LANDED", "LOST", None)
    )
    messages = [
        (0, sent_at, landed),
        (1, sent_at, lost),
        (2, sent_at, null_ticker),
        (3, sent_at, None),
        (4, None, lost),
    ]
    expect(
        queries.stream_overdue_messages,
        [(1, sent_at, "LOST", event_time), (None, sent_at, "LOST", event_time)],
        tick_messages=[*messages, (None, sent_at, lost)] * 2,
        stock_prices_json=[(landed, sent_at), (lost, None), (None, sent_at)] * 2,
    )
