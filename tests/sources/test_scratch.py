from unittest.mock import Mock

import pytest

from tapewright.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    cached,
    materialize,
    get_checkpoint_dir,
)


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_materialize_writes_files_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            mock_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(mock_cluster_session({}))


def test_cached_unpersists_after_failure(spark):
    df = spark.range(17)
    with pytest.raises(ZeroDivisionError), cached(df):
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
