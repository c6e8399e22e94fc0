from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tapewright.models import marts
from tapewright.operators import sizing
from tapewright.plans import star
from tapewright.sources.datasets import DOC_SCHEMA, RAW_SCHEMA
from tests.building import (
    at,
    collect_multiset,
    envelope,
    collect_dict,
    tick,
    collect_tuples,
)
from tests.stopping import Stopped, fail_after_writes

NOW = at("02-06 01:00")


@pytest.fixture(autouse=True)
def raw_logs(frame, lake):
    ticks = [
        tick("AAA", "02-02 14:30", 1.0),
        tick("AAA", "02-03 14:30", 2.0),
        tick("LATE", "02-04 14:30", 3.0),
    ]
    lake.raw_prices.append(
        frame(RAW_SCHEMA, [(payload, at("02-04 15:00")) for payload in ticks]), "first"
    )
    lake.raw_companies.append(
        frame(RAW_SCHEMA, [(envelope("AAA", longName="Alder"), at("02-04 00:20"))]),
        "first",
    )


def test_failed_check_marks_run_failed_but_keeps_tables_published(frame, lake):
    result = star.refresh_star_schema(lake, frame(DOC_SCHEMA, []), ["AAA"], NOW)
    failed_checks = [
        (row.column_name, row.check_name, row.failures)
        for row in result.rows
        if not row.passed
    ]
    assert not result.passed and len(result.rows) == 6
    assert failed_checks == [("company_pk", "not_null", 1)]
    assert lake.fact.read().count() == 3


@pytest.mark.parametrize("writes", range(1, 9))
def test_daily_run_recovers_from_failure_after_any_write_and_loads_documents_once(
    frame, lake, writes
):
    docs = frame(DOC_SCHEMA, [("LATE", at("02-06 00:00"), '{"longName": "Larch"}')])
    with fail_after_writes(writes), pytest.raises(Stopped):
        star.refresh_star_schema(lake, docs, ["LATE"], NOW)
    assert star.refresh_star_schema(lake, docs, ["LATE"], NOW).passed
    assert lake.raw_companies.read().count() == 2
    published_df = marts.with_company(
        lake.fact.read(), lake.dimension.read(), "company_name"
    )
    assert collect_dict(published_df, "close_price", "company_name") == {
        1.0: "Alder",
        2.0: "Alder",
        3.0: "Larch",
    }


def test_fact_is_unchanged_when_dimension_is_too_large_to_broadcast(lake, monkeypatch):
    star.build_star_schema(lake)
    with_broadcast = collect_multiset(lake.fact.read())
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", sizing.ROW_OVERHEAD_BYTES)
    assert not sizing.fits_broadcast(lake.dimension.read().select("ticker"))
    star.publish_fact(lake)
    assert collect_multiset(lake.fact.read()) == with_broadcast


def test_check_raises_for_unpublished_marts(lake):
    with pytest.raises(FileNotFoundError):
        star.check_star_schema(lake)


def test_custom_layer_name_is_trimmed_and_not_prefixed(lake):
    star.build_star_schema(replace(lake, analytics_layer="  trial ", staging_layer=" "))
    assert {path.name for path in Path(lake.root).iterdir()} == {
        "raw",
        "quarantine",
        "staging",
        "trial",
    }


def test_refresh_fact_writes_only_changes_and_matches_full_rebuild(frame, lake):
    star.build_star_schema(lake)
    unchanged_partition_files = lake.fact.read([date(2026, 2, 2)]).inputFiles()
    ticks = [
        tick("AAA", "02-02 14:30", 1.0),
        tick("AAA", "02-03 14:30", 2.5),
        tick("AAA", "02-05 14:30", 4.0),
    ]
    lake.raw_prices.append(
        frame(RAW_SCHEMA, [(payload, NOW) for payload in ticks]), "second"
    )
    lake.raw_companies.append(frame(RAW_SCHEMA, [(envelope("LATE"), NOW)]), "second")
    star.build_fact_inputs(lake)

    # Expect one write for the diff, followed by one for the changed date partitions.
    with fail_after_writes(3):
        changes = collect_dict(star.refresh_fact(lake), "close_price", "merge_action")

    assert changes == {2.5: "updated", 3.0: "updated", 4.0: "inserted"}
    assert collect_multiset(lake.fact.read()) == collect_multiset(
        marts.fact_stock_prices(lake.price_staging.read(), lake.dimension.read())
    )
    assert lake.fact.read([date(2026, 2, 2)]).inputFiles() == unchanged_partition_files
    assert star.refresh_fact(lake).isEmpty()


def test_refresh_fact_deletes_bars_missing_from_staging(lake):
    star.build_star_schema(lake)
    lake.price_staging.replace(lake.price_staging.read().filter("close_price = 2"))
    star.refresh_fact(lake)
    assert collect_tuples(lake.fact.read(), "close_price") == [(2.0,)]
