"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapewright.lake import Lake
from tapewright.session import build_session
from tests import building, odd_market
from tests.comparing import assert_same_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Most plans run once on a few rows, so the optimising JIT compiler would only add overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one that observes daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return building.write_data_folder(
        tmp_path_factory.mktemp("odd"), odd_market.make_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return building.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and tuples."""
    return partial(building.frame, spark)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def expect(spark, tmp_path):
    """Run a named query on the given datasets and assert that it returns the expected rows, in any order."""

    def assert_query_result(
        query, expected_rows: list[tuple], **datasets: list[tuple]
    ) -> None:
        result_df = query(spark, building.write_data_folder(tmp_path, datasets))
        assert_same_rows(
            result_df.toArrow(),
            building.arrow_table(result_df.schema.toDDL(), expected_rows),
        )

    return assert_query_result
