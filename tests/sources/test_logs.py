from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tapewright.sources.datasets import RAW_SCHEMA
from tapewright.sources.folders import Folder
from tapewright.sources.logs import RawLog
from tests.building import at, collect_tuples
from tests.stopping import Stopped, fail_after_writes


@pytest.fixture
def log(spark, tmp_path, frame) -> RawLog:
    raw_log = RawLog(Folder(spark, str(tmp_path / "log")))
    raw_log.append(
        frame(RAW_SCHEMA, [("a", at("02-02 23:59")), ("b", at("02-03 00:00"))]), "first"
    )
    raw_log.append(
        frame(RAW_SCHEMA, [("c", at("02-03 00:01")), ("d", at("02-04 00:00"))]),
        "second",
    )
    return raw_log


def concat_record_contents(df) -> str:
    return "".join(sorted(text for (text,) in collect_tuples(df, "record_content")))


def test_append_skips_already_committed_load(log, frame):
    log.append(frame(RAW_SCHEMA, [("x", at("02-05 00:00"))]), "second")
    assert log.loads() == ["first", "second"]
    assert concat_record_contents(log.read()) == "abcd"


def test_uncommitted_load_is_invisible_and_can_be_retried_on_another_day(log, frame):
    with fail_after_writes(1), pytest.raises(Stopped):
        log.append(frame(RAW_SCHEMA, [("x", at("02-04 23:59"))]), "third")
    assert not log.has("third")
    assert (
        concat_record_contents(log.read())
        == concat_record_contents(log.between(None, None))
        == "abcd"
    )

    log.append(frame(RAW_SCHEMA, [("x", at("02-05 00:01"))]), "third")
    assert concat_record_contents(log.read()) == "abcdx"


def test_load_interrupted_between_partitions_is_invisible_until_recovered(log, frame):
    df = frame(RAW_SCHEMA, [("x", at("02-04 23:59")), ("y", at("02-05 00:00"))])
    original_move = Folder.move_to

    def move_then_fail(folder: Folder, target: Folder) -> None:
        original_move(folder, target)
        raise Stopped

    with patch.object(Folder, "move_to", move_then_fail), pytest.raises(Stopped):
        log.append(df, "third")
    assert concat_record_contents(log.read()) == "abcd"
    log.recover()
    assert concat_record_contents(log.read()) == "abcdxy"


def test_stream_reads_interrupted_load_only_after_commit(log, frame, tmp_path):
    df = frame(RAW_SCHEMA, [("x", at("02-04 23:59"))])
    batches = []

    def process_available() -> None:
        writer = log.read_stream().writeStream.foreachBatch(
            lambda batch_df, _: batches.append(concat_record_contents(batch_df))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "position")
        ).awaitTermination()

    with fail_after_writes(1), pytest.raises(Stopped):
        log.append(df, "third")
    process_available()
    log.append(df, "third")
    process_available()
    assert batches == ["abcd", "x"]


def test_hadoop_calls_per_read_do_not_grow_with_load_count(log):
    def count_hadoop_calls() -> int:
        with patch.object(
            Folder, "_in_hadoop", autospec=True, side_effect=Folder._in_hadoop
        ) as in_hadoop:
            log.read()
        return in_hadoop.call_count

    baseline_calls = count_hadoop_calls()
    partition_dir = Path(log.folder.path, "day=2026-02-04")
    (file,) = partition_dir.glob("second.*")
    for load_id in range(10_000):
        (partition_dir / file.name.replace("second", str(load_id))).hardlink_to(file)
        Path(log.folder.path, "_loads", str(load_id)).mkdir()
    assert count_hadoop_calls() == baseline_calls
    assert len(log.read([date(2026, 2, 4)])._jdf.inputFiles()) == 10_001


def test_log_is_readable_as_plain_partitioned_parquet(spark, log):
    assert (
        concat_record_contents(
            spark.read.parquet(log.folder.path).filter("day = DATE '2026-02-03'")
        )
        == "bc"
    )


def test_between_excludes_bounds_and_prunes_partitions(log):
    df = log.between(at("02-03 00:00"), at("02-04 00:00"))
    assert concat_record_contents(df) == "c"
    assert not any("2026-02-02" in path for path in df.inputFiles())


def test_log_reads_include_archive(log, frame):
    log_with_archive = replace(
        log,
        archive=frame(RAW_SCHEMA, [("y", at("01-01 00:00")), ("z", at("02-03 12:00"))]),
    )
    assert concat_record_contents(log_with_archive.read()) == "abcdyz"
    assert concat_record_contents(log_with_archive.read([date(2026, 2, 3)])) == "bcz"
    assert (
        concat_record_contents(log_with_archive.between(at("02-03 00:01"), None))
        == "dz"
    )
