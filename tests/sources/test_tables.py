import shutil
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, raise_error

from tapewright.operators import joins
from tapewright.sources.folders import Folder
from tapewright.sources.tables import FEW_DAYS_THRESHOLD, Table
from tests.building import at, collect_dict
from tests.stopping import Stopped, retry_with_injected_failures

SCHEMA = "key string, dated date, value int"
MONDAY = date(2026, 2, 2)
TUESDAY = date(2026, 2, 3)
WEDNESDAY = date(2026, 2, 4)


@pytest.fixture(params=["by day", "in one folder"])
def table(request, spark, tmp_path, frame) -> Table:
    partition_col = col("dated") if request.param == "by day" else None
    seeded_table = Table(
        Folder(spark, str(tmp_path / "table")), SCHEMA, ["key"], partition_col
    )
    seeded_table.upsert(
        frame(
            SCHEMA,
            [("a", MONDAY, 1), ("b", TUESDAY, 1), ("c", TUESDAY, 1), (None, None, 1)],
        )
    )
    return seeded_table


partitioned_by_day = pytest.mark.parametrize("table", ["by day"], indirect=True)


def values(table: Table, days=None) -> dict:
    return collect_dict(table.read(days), "key", "value")


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(Folder(spark, str(tmp_path / "missing")), SCHEMA)
    assert not missing_table.exists()
    assert missing_table.read().columns == ["key", "dated", "value"]
    assert missing_table.read().isEmpty()


def test_upsert_updates_inserts_and_deletes(table, frame):
    updates_df = frame(
        SCHEMA, [("b", TUESDAY, 2), ("d", WEDNESDAY, 2), (None, None, 2)]
    )
    table.upsert(updates_df, deleting=frame(SCHEMA, [("a", MONDAY, 1)]))
    assert values(table) == {"b": 2, "c": 1, "d": 2, None: 2}
    assert not list(Path(f"{table.folder.path}.drafts").iterdir())


@pytest.mark.parametrize("sieve_words", [1, joins.SIEVE_WORDS])
def test_upsert_across_many_partitions_does_not_lose_or_duplicate_rows(
    spark, tmp_path, frame, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    table = Table(
        Folder(spark, str(tmp_path / "table")),
        "key bigint, dated date, value int",
        ["key"],
        col("dated"),
    )

    def make_df(keys, value: int):
        rows = [
            (key, key and date(2026, 2, 1 + key % (FEW_DAYS_THRESHOLD + 1)), value)
            for key in keys
        ]
        return frame("key int, dated date, value int", rows)

    updated_keys = [None, *range(1, 20), 200]
    table.upsert(make_df([None, *range(1, 100)], 1))
    table.upsert(make_df(updated_keys, 2), deleting=make_df([99], 1))
    assert values(table) == dict.fromkeys(range(1, 99), 1) | dict.fromkeys(
        updated_keys, 2
    )


def test_empty_upsert_writes_nothing(table, frame):
    files = table.read().inputFiles()
    table.upsert(frame(SCHEMA, []))
    assert table.read().inputFiles() == files


@partitioned_by_day
def test_upsert_does_not_rewrite_unaffected_partitions(table, frame):
    files = table.read([MONDAY, None]).inputFiles()
    table.upsert(frame(SCHEMA, [("b", TUESDAY, 2)]))
    assert table.read([MONDAY, None]).inputFiles() == files
    assert values(table, [MONDAY, None, WEDNESDAY]) == {"a": 1, None: 1}


@pytest.mark.parametrize("write", [Table.replace, Table.overwrite])
def test_full_overwrite_drops_existing_rows(table, frame, write):
    write(table, frame(SCHEMA, [("d", WEDNESDAY, 2)]))
    assert values(table) == {"d": 2}


@partitioned_by_day
@pytest.mark.parametrize("write", [Table.replace, Table.overwrite])
def test_overwrite_clears_specified_partition_with_no_new_rows(table, frame, write):
    write(table, frame(SCHEMA, [("b", TUESDAY, 2)]), [MONDAY, TUESDAY])
    assert values(table) == {"b": 2, None: 1}


def test_evaluation_error_during_replace_leaves_table_unchanged(table, frame):
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn("value", raise_error("made-up failure").cast("int"))
        )
    table.upsert(frame(SCHEMA, [("b", TUESDAY, 2)]))
    assert values(table) == {"a": 1, "b": 2, "c": 1, None: 1}


def test_upsert_can_be_retried_after_failure_at_any_write(table, frame):
    assert (
        retry_with_injected_failures(
            lambda: table.upsert(
                frame(SCHEMA, [("b", TUESDAY, 2), ("d", WEDNESDAY, 2)])
            )
        )
        >= 2
    )
    assert values(table) == {"a": 1, "b": 2, "c": 1, "d": 2, None: 1}


def test_recovers_rows_after_interrupted_swap(table, frame):
    def delete_old_files_then_fail(*_):
        shutil.rmtree(
            table.folder.path
            if table.day is None
            else f"{table.folder.path}/day={TUESDAY}"
        )
        raise Stopped

    with patch.object(Table, "_swap_in", delete_old_files_then_fail), pytest.raises(
        Stopped
    ):
        table.upsert(frame(SCHEMA, [("b", TUESDAY, 2)]))
    table.upsert(frame(SCHEMA, [("b", TUESDAY, 3)]))
    table.recover()
    assert values(table) == {"a": 1, "b": 3, "c": 1, None: 1}


@pytest.mark.parametrize("day_of_last_load", [MONDAY, TUESDAY, None])
def test_high_water_mark_considers_all_partitions(
    spark, tmp_path, frame, day_of_last_load
):
    schema = "dated date, loaded timestamp"
    table = Table(Folder(spark, str(tmp_path / "table")), schema, day=col("dated"))
    rows = [
        (MONDAY, at("02-02 10:00")),
        (TUESDAY, at("02-03 10:00")),
        (day_of_last_load, at("02-05 10:00")),
    ]
    table.overwrite(frame(schema, rows))
    assert table.high_water_mark("loaded") == at("02-05 10:00")
