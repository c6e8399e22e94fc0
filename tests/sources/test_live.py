from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tapewright.sources import live
from tapewright.sources.folders import Folder
from tapewright.sources.live import Batch, LiveTable
from tests.building import at, collect_dict
from tests.stopping import retry_with_injected_failures
from tests.test_execution_plans import get_final_plan, count_shuffles

SCHEMA = "key string, time timestamp, version int"
MONDAY = at("02-02 14:30")
TUESDAY = at("02-03 14:30")


@pytest.fixture
def table(spark, tmp_path) -> LiveTable:
    return LiveTable(
        Folder(spark, str(tmp_path / "table")),
        SCHEMA,
        ["key"],
        ["version"],
        col("time"),
    )


def test_batch_writes_only_its_own_rows_between_compactions(table, frame, monkeypatch):
    monkeypatch.setattr(live, "FOLD_EVERY", 12)
    seen_files, rows_written, expected = set(), [], {}
    for batch_id in range(20):
        rows = [(f"{batch_id}-{index}", TUESDAY, 1) for index in range(9)] + [
            ("late", MONDAY, batch_id % 15)
        ]
        table.before(Batch("stream", batch_id)).upsert(frame(SCHEMA, rows * 2))
        new_files = set(Path(table.folder.path).rglob("*.parquet")) - seen_files
        rows_written.append(sum(pq.read_metadata(path).num_rows for path in new_files))
        seen_files |= new_files
        expected |= {key: version for key, _, version in rows}
    assert rows_written == [10] * 12 + [12 * 9 + 1 + 10] + [10] * 7
    assert collect_dict(table.read(), "key", "version") == expected | {"late": 14}


def test_replayed_batch_reads_same_snapshot_after_compaction(table, frame, monkeypatch):
    monkeypatch.setattr(live, "FOLD_EVERY", 1)
    table.before(Batch("stream", 0)).upsert(frame(SCHEMA, [("counter", None, 0)]))
    for batch_id in (1, 2):

        def increment_counter() -> None:
            snapshot = table.before(Batch("stream", batch_id))
            snapshot.upsert(snapshot.read().withColumn("version", col("version") + 1))

        assert retry_with_injected_failures(increment_counter) >= 1
    assert collect_dict(table.read(), "key", "version") == {"counter": 2}


def test_lookups_include_compacted_and_recent_rows_but_exclude_deleted_rows(
    table, frame, monkeypatch
):
    monkeypatch.setattr(live, "FOLD_EVERY", 1)
    first_batch = [
        ("a", MONDAY, 1),
        ("b", TUESDAY, 1),
        ("c", TUESDAY, 1),
        ("d", TUESDAY, 1),
        (None, None, 1),
    ]
    table.before(Batch("stream", 0)).upsert(frame(SCHEMA, first_batch))
    second_batch = [("b", TUESDAY, 1, True), ("c", TUESDAY, 2, False)]
    table.before(Batch("stream", 1)).upsert(
        frame(f"{SCHEMA}, is_deleted boolean", second_batch)
    )

    result_df = table.near(
        frame(SCHEMA, [first_batch[1], first_batch[2], first_batch[4]]), ["key"]
    )
    assert collect_dict(result_df, "key", "version") == {"c": 2, None: 1}
    assert not any("2026-02-02" in path for path in result_df.inputFiles())
    assert collect_dict(table.since(TUESDAY), "key", "version") == {"c": 2, "d": 1}


def test_unversioned_table_writes_without_shuffle_and_deduplicates_on_read(
    table, frame
):
    table = replace(table, version=[])
    rows = [
        ("a", MONDAY, 1, False),
        ("b", MONDAY, 1, False),
        ("b", MONDAY, 1, True),
        (None, None, 1, None),
    ]
    with patch.object(live, "marking_writer", wraps=live.marking_writer) as writer:
        table.before(Batch("stream", 0)).upsert(
            frame(f"{SCHEMA}, is_deleted boolean", rows * 2)
        )
    assert count_shuffles(get_final_plan(writer.call_args.args[0])) == 0
    assert collect_dict(table.read(), "key", "version") == {"a": 1, None: 1}


def test_time_only_lookup_skips_bloom_filter_join(table, frame):
    lookup_df = frame(SCHEMA, [("other", MONDAY, 1)])
    assert table.near(lookup_df, []).isEmpty()
    table.before(Batch("stream", 0)).upsert(
        frame(SCHEMA, [("a", MONDAY, 1), ("b", at("02-02 14:35"), 1)])
    )
    result_df = table.near(lookup_df, [])
    assert "Join" not in get_final_plan(result_df) and collect_dict(
        result_df, "key", "version"
    ) == {"a": 1}
