from tapewright.operators.merge import high_water_mark, merge_by_key, filter_newer_than
from tapewright.operators.rows import latest_per_key
from tests.building import at, collect_dict, collect_tuples

SCHEMA = "key string, version int, value string"


def test_merge_replaces_entire_row_and_matches_null_keys(frame):
    target_df = frame(SCHEMA, [("a", 9, "old"), ("b", 1, "kept"), (None, 1, "old")])
    updates_df = frame(SCHEMA, [("a", 1, None), ("c", 1, "new"), (None, 2, "new")])
    merged_df = merge_by_key(target_df, updates_df, ["key"])
    assert collect_dict(merged_df, "key", "value") == {
        "a": None,
        "b": "kept",
        "c": "new",
        None: "new",
    }


def test_merge_ordered_by_version_ignores_stale_updates(frame):
    target_df = frame(SCHEMA, [("a", 5, "stored"), ("b", 5, "stored")])
    updates_df = frame(
        SCHEMA, [("a", 4, "stale"), ("b", 7, "newest"), ("b", 6, "newer")]
    )
    merged_df = merge_by_key(target_df, updates_df, ["key"], ["version"])
    assert collect_dict(merged_df, "key", "value") == {"a": "stored", "b": "newest"}


def test_latest_per_key_ranks_nulls_last_and_breaks_ties_in_column_order(frame):
    df = frame(
        SCHEMA,
        [
            ("a", None, "z"),
            ("a", 1, "x"),
            ("a", 1, "y"),
            ("a", 1, "y"),
            (None, None, "only"),
        ],
    )
    assert collect_dict(
        latest_per_key(df, ["key"], ["version", "value"]), "key", "value"
    ) == {"a": "y", None: "only"}


def test_filter_newer_than_keeps_only_rows_strictly_after_high_water_mark(frame):
    watermark = high_water_mark(
        frame("time timestamp", [(at("02-03 10:00:00.000001"),), (None,)]), "time"
    )
    df = frame(
        "time timestamp",
        [(at("02-03 10:00:00.000001"),), (at("02-03 10:00:00.000002"),)],
    )
    assert collect_tuples(filter_newer_than(df, "time", watermark)) == [
        (at("02-03 10:00:00.000002"),)
    ]


def test_empty_table_has_no_high_water_mark_so_all_rows_are_new(frame):
    watermark = high_water_mark(frame("time timestamp", []), "time")
    assert watermark is None
    assert (
        filter_newer_than(
            frame("time timestamp", [(at("02-03 10:00"),)]), "time", watermark
        ).count()
        == 1
    )
