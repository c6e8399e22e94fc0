"""Compare each named query with its reference SQL on sample, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tapewright import catalog
from tests.comparing import assert_same_rows, run_sql

QUERIES = catalog.get_named_queries()
DATA_DIR_FIXTURES = ("small_dir", "odd_dir", "empty_dir")
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not catalog.has_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for the selected test cases. Small jobs leave most cores idle, so two run concurrently."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=2)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(
        catalog.load_sql_statement(name), request.getfixturevalue(folder)
    )
    assert_same_rows(results[name, folder].result(), expected)
    assert (
        folder != "odd_dir" or expected.num_rows
    ), "The odd market gives this query nothing to find"


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, folder):
    assert results[name, folder].result().num_rows == 0
