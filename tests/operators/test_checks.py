import pytest

from tapewright.operators.checks import (
    NotNull,
    Relationship,
    Unique,
    find_duplicate_keys,
    failing_rows,
    run_checks,
)
from tapewright.sources.scratch import materialize
from tests.building import collect_multiset, collect_tuples
from tests.test_execution_plans import get_final_plan

CHECKS = [
    Unique("child", "key"),
    NotNull("child", "key"),
    Relationship("child", "key", "parent", "id"),
]


@pytest.fixture
def tables(frame):
    child_df = frame("key string", [("a",), ("a",), ("a",), ("x",), (None,), (None,)])
    return {"child": child_df, "parent": frame("id string", [("a",), ("a",), (None,)])}


def test_each_check_type_counts_failures(tables):
    report = collect_tuples(
        run_checks(CHECKS, tables), "check_name", "rows_checked", "failures", "passed"
    )
    assert sorted(report) == [
        ("not_null", 6, 2, False),
        ("relationships", 6, 1, False),
        ("unique", 6, 1, False),
    ]


def test_empty_table_passes_all_checks(tables):
    report = run_checks(CHECKS, tables | {"child": tables["child"].limit(0)})
    assert (
        collect_tuples(report, "rows_checked", "failures", "passed")
        == [(0, 0, True)] * 3
    )


def test_failing_rows_are_returned_once_per_check(tables):
    actual = collect_multiset(
        failing_rows(CHECKS, tables, "child"), "check_name", "key"
    )
    assert actual == {
        ("unique", "a"): 3,
        ("not_null", None): 2,
        ("relationships", "x"): 1,
    }


def test_nulls_are_not_duplicates(tables):
    assert collect_tuples(find_duplicate_keys(tables["child"], "key")) == [("a", 3)]


def test_checks_on_same_column_are_reported_separately_in_input_order(tables):
    self_reference = Relationship("child", "key", "child", "key")
    checks = [
        CHECKS[2],
        NotNull("parent", "id"),
        self_reference,
        CHECKS[1],
        CHECKS[0],
        CHECKS[2],
    ]
    assert collect_tuples(run_checks(checks, tables)) == [
        ("child", "key", "relationships", 6, 1, False),
        ("parent", "id", "not_null", 3, 1, False),
        ("child", "key", "relationships", 6, 0, True),
        ("child", "key", "not_null", 6, 2, False),
        ("child", "key", "unique", 6, 1, False),
        ("child", "key", "relationships", 6, 1, False),
    ]


def test_checks_on_same_column_share_one_scan(tables):
    report = run_checks(CHECKS, tables | {"child": materialize(tables["child"])})
    assert get_final_plan(report).count("FileScan") == 1


def test_not_null_check_alone_avoids_hash_partitioning(tables):
    assert "hashpartitioning" not in get_final_plan(
        run_checks([NotNull("child", "key")], tables)
    )
