"""Test two incremental staging runs against hand-computed results."""

import pytest

from tapewright.models.prices import MEASURES
from tapewright.plans.staging import company_staging, price_staging
from tapewright.sources.datasets import RAW_SCHEMA
from tests.building import (
    at,
    collect_multiset,
    envelope,
    collect_dict,
    tick,
    collect_tuples,
    naive_datetime,
)
from tests.stopping import retry_with_injected_failures

UNPARSEABLE_MESSAGE = '{"event_time": "NaT"}'
FIRST_LOAD = [
    (tick("AAA", "01-30 14:30", 100.5, Volume=1200.0), at("01-30 14:30:10")),
    (
        tick(
            "AAA", "01-30 14:30", 101.0, Open=100.0, High=101.5, Low=99.5, Volume=1500.0
        ),
        at("01-30 14:30:20"),
    ),
    (tick("BBB", "01-30 14:30", 50.0), at("01-30 14:30:20")),
    (UNPARSEABLE_MESSAGE, at("01-30 14:30:20")),
    (tick("AAA", "01-30 14:31", 102.0), at("01-30 14:31:10")),
    (UNPARSEABLE_MESSAGE, at("01-30 14:31:15")),
]
SECOND_LOAD = [
    (tick("AT MARK", "01-30 14:31", 7.0), at("01-30 14:31:10")),
    (tick("AAA", "01-30 14:31", 102.5, Volume=3_000_000_000), at("01-30 14:31:20")),
    (tick("AAA", "01-26 14:29", 99.0), at("01-30 14:31:30")),
    (tick("BBB", "01-30 14:30", None), at("01-30 14:31:30")),
    (tick("BBB", None), at("01-30 14:31:30")),
    (UNPARSEABLE_MESSAGE, at("01-31 00:00")),
]
EXPECTED_AFTER_BOTH_LOADS = {
    ("AAA", naive_datetime("01-26 14:29"), 99.0, 0.0, 0.0, 0.0, 0): 1,
    ("AAA", naive_datetime("01-30 14:30"), 101.0, 100.0, 101.5, 99.5, 1500): 1,
    ("AAA", naive_datetime("01-30 14:31"), 102.5, 0.0, 0.0, 0.0, 3_000_000_000): 1,
    ("BBB", naive_datetime("01-30 14:30"), 0.0, 0.0, 0.0, 0.0, 0): 1,
    ("BBB", None, 0.0, 0.0, 0.0, 0.0, 0): 1,
}


@pytest.fixture
def staging(frame, lake):
    """Return price staging after its first refresh, with the second load appended but not yet processed."""
    lake.raw_prices.append(frame(RAW_SCHEMA, FIRST_LOAD), "first")
    price_staging(lake).refresh()
    lake.raw_prices.append(frame(RAW_SCHEMA, SECOND_LOAD), "second")
    return price_staging(lake)


def bars(staging):
    return collect_multiset(
        staging.table.read(), "ticker", "trade_timestamp", *MEASURES
    )


def test_refresh_upserts_rows_after_watermark_and_rerun_is_noop(staging):
    changes = collect_multiset(staging.refresh_with_changes(), "ticker", "merge_action")
    assert changes == {
        (ticker, action): 1
        for ticker in ("AAA", "BBB")
        for action in ("inserted", "updated")
    }
    assert bars(staging) == EXPECTED_AFTER_BOTH_LOADS

    files = staging.table.read().inputFiles()
    assert staging.refresh_with_changes().isEmpty()
    assert staging.table.read().inputFiles() == files


def test_retry_after_failure_does_not_lose_or_duplicate_rows(staging):
    assert retry_with_injected_failures(staging.refresh) >= 3
    assert bars(staging) == EXPECTED_AFTER_BOTH_LOADS
    rejected = collect_multiset(
        staging.rejects.read(), "record_content", "ingestion_time"
    )
    assert rejected == {
        row: 1 for row in FIRST_LOAD + SECOND_LOAD if row[0] == UNPARSEABLE_MESSAGE
    }


def test_full_refresh_includes_rows_at_watermark(staging):
    staging.refresh(full=True)
    assert bars(staging) == EXPECTED_AFTER_BOTH_LOADS | {
        ("AT MARK", naive_datetime("01-30 14:31"), 7.0, 0.0, 0.0, 0.0, 0): 1
    }


@pytest.mark.parametrize("full", [False, True])
def test_strict_refresh_fails_before_modifying_table(staging, full):
    before = bars(staging)
    with pytest.raises(Exception, match="unreadable_event_time"):
        staging.refresh(full, strict=True)
    assert bars(staging) == before


def test_refresh_loads_all_rows_into_empty_table(frame, lake):
    price_staging(lake).refresh()
    assert lake.price_staging.exists()
    lake.raw_prices.append(frame(RAW_SCHEMA, FIRST_LOAD), "first")
    price_staging(lake).refresh()
    assert lake.price_staging.read().count() == 3


def test_new_snapshot_replaces_entire_company_row(frame, lake):
    loads = {
        "01-30 00:20": [
            envelope("BBB", longName="Birch Bank", sector="Finance"),
            envelope(None, longName="Old"),
        ],
        "01-31 00:20": [
            envelope("BBB", longName="Birch"),
            envelope(None, longName="New"),
            envelope("C", marketCap=""),
        ],
    }
    for load_id, (time, documents) in enumerate(loads.items()):
        lake.raw_companies.append(
            frame(RAW_SCHEMA, [(document, at(time)) for document in documents]),
            str(load_id),
        )
        company_staging(lake).refresh()
    staging_df = lake.company_staging.read()
    assert collect_dict(staging_df, "ticker", "company_name") == {
        "BBB": "Birch",
        None: "New",
    }
    assert collect_multiset(staging_df, "sector") == {(None,): 2}
    assert collect_tuples(lake.rejected_companies.read(), "reason") == [
        ("unreadable_market_cap",)
    ]


def test_deduplicates_valid_rows_but_not_rejected_rows(frame, lake):
    payloads = [tick(None, None), UNPARSEABLE_MESSAGE] * 3
    lake.raw_prices.append(
        frame(RAW_SCHEMA, [(payload, at("01-30 14:30")) for payload in payloads]),
        "first",
    )
    price_staging(lake).refresh()
    assert (lake.price_staging.read().count(), lake.rejected_ticks.read().count()) == (
        1,
        3,
    )
