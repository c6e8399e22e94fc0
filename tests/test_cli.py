import json
import shlex

import pyarrow.parquet as pq
import pytest

from tapewright import catalog
from tapewright.cli import main
from tapewright.cli.options import EXIT_CHECKS_FAILED
from tapewright.cli.reports import REPORTS
from tapewright.lake import Lake
from tapewright.sources.datasets import RAW_SCHEMA
from tapewright.streaming import current, enrichment, monitors
from tests.building import (
    at,
    collect_multiset,
    envelope,
    tick,
    collect_tuples,
    write_data_folder,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts its exit code and returns its stdout."""

    def run_command(command: str, expected_exit_code: int = 0) -> str:
        assert main(shlex.split(command)) == expected_exit_code
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_polls_to_validated_star_schema(run, lake, tmp_path):
    polls = [
        (poll, at(f"02-20 14:3{poll}:10"), at(f"02-20 14:3{poll}"), *[1.0] * 50)
        for poll in range(3)
    ]
    data_dir = write_data_folder(
        tmp_path,
        {"bar_frames": polls, "company_docs": [("ZQVA", at("02-20 00:00"), "{}")]},
    )
    topic_arg = f"--topic text:{tmp_path}/topic"
    path_args = f"--lake {lake.root} --data {data_dir}"
    for _ in range(2):
        run(f"publish-ticks --data {data_dir} {topic_arg} --tickers ZQVA")
    with pytest.raises(FileNotFoundError, match="has not been published"):
        run(f"stream enrich {topic_arg} --lake {lake.root}")
    run(f"stream land {topic_arg} --lake {lake.root} --batch-size 1")
    assert lake.raw_prices.read().count() == 3

    report = run(
        f"daily-run {path_args} --now 2026-02-21T01:00 --tickers NOBODY",
        EXIT_CHECKS_FAILED,
    )
    assert "fact_stock_prices.company_pk not_null: FAIL" in report
    run(f"check --lake {lake.root} --keep-failures", EXIT_CHECKS_FAILED)
    assert lake.failing_fact_rows.read().count() == 3

    run(f"ingest-companies {path_args} --now 2026-02-22T01:00 --tickers ZQVA")
    assert run(f"refresh-fact --lake {lake.root}") == "updated 3\n"
    assert run(f"check --lake {lake.root}").count(": pass") == 6
    (tmp_path / "checks.toml").write_text(
        '[[not_null]]\ntable = "stg_company_info"\ncolumn = "sector"\n'
    )
    report = run(
        f"check --lake {lake.root} --checks {tmp_path}/checks.toml", EXIT_CHECKS_FAILED
    )
    assert report.endswith("stg_company_info.sector not_null: FAIL (1)\n")

    run(f"stream-dimension --lake {lake.root}")
    assert collect_multiset(
        current.live_dimension(lake).read(), *lake.dimension.read().columns
    ) == collect_multiset(lake.dimension.read())
    run(f"stream enrich {topic_arg} --lake {lake.root}")
    assert (
        enrichment.enriched_ticks(lake).read().dropna(subset="company_pk").count() == 3
    )
    run(f"stream overdue {topic_arg} --lake {lake.root}")
    assert (
        monitors.unlanded_messages(lake).exists()
        and monitors.unlanded_messages(lake).read().isEmpty()
    )


def test_lake_load_and_repair_commands(run, spark, lake, small_dir, tmp_path):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "batch.json").write_text(
        f"{tick('NEW', '02-03 14:30', 1.0)}\n{envelope('NEW')}\n"
    )
    path_args = f"--lake {lake.root} --archive {small_dir}"
    run(f"refresh-staging prices {path_args}")
    run(f"load-stage {tmp_path}/stage {path_args} --now 2026-02-04T00:00")
    assert run(f"recover-skipped {path_args} --since 2026-02-03") == "inserted 1\n"
    assert "inserted" in run(f"backfill {path_args} --data {small_dir}")
    run(f"restate 2026-02-03 2026-02-03 {path_args}")
    run(f"build --full {path_args}")
    run(f"publish-history {path_args}")
    assert collect_tuples(
        lake.company_history.read().filter("ticker = 'NEW'"), "version_no"
    ) == [(1,)]

    assert run(f"compact {path_args} --before 2026-02-16").startswith("read ")
    run(f"reroute {path_args}")
    companies_df = Lake(spark, lake.root, archive=small_dir).raw_companies.read()
    assert all(
        "Close" not in json.loads(text)
        for (text,) in collect_tuples(companies_df, "record_content")
    )


def test_lake_reports_match_named_queries(run, lake, odd_dir, tmp_path):
    run(f"build --lake {lake.root} --archive {odd_dir}")
    for name in REPORTS:
        run(f"report {name} --lake {lake.root} --output {tmp_path}/{name}")
        assert_same_rows(
            pq.read_table(tmp_path / name),
            run_sql(catalog.load_sql_statement(name), odd_dir),
        )


def test_sql_command_queries_all_layers_and_raw_json_fields(
    run, spark, frame, lake, tmp_path
):
    lake.raw_prices.append(
        frame(RAW_SCHEMA, [(tick("AAA", "02-03 14:30", 1.5), at("02-03 14:31"))]),
        "first",
    )
    lake.raw_companies.append(
        frame(RAW_SCHEMA, [(envelope("AAA", staff=12), at("02-03 00:20"))]), "first"
    )
    run(f"build --lake {lake.root}")
    statement = """SELECT close_price, record_content:raw_data.staff::int AS staff
                   FROM fact_stock_prices JOIN dim_company USING (company_pk)
                   JOIN company_info_json ON record_content:ticker::string = dim_company.ticker"""
    run(f'sql "{statement}" --lake {lake.root} --output {tmp_path}/result')
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result")) == [(1.5, 12)]


def test_query_saves_model_to_model_path(run, small_dir, tmp_path):
    run(f"query return_factor_model --data {small_dir} --model-path {tmp_path}")
    assert {path.name for path in tmp_path.iterdir()} == {"factor_returns", "loadings"}
    with pytest.raises(ValueError, match="has no model"):
        run(f"query daily_candles --data {small_dir} --model-path {tmp_path}")


def test_build_fails_on_missing_lake_without_creating_files(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been loaded"):
        run(f"build --lake {tmp_path}/typo")
    assert not list(tmp_path.iterdir())


def test_rejects_lake_root_with_glob_characters(run, tmp_path):
    with pytest.raises(ValueError, match="cannot hold"):
        run(f"build --lake {tmp_path}/[old]")


def test_named_queries_are_listed_shown_and_written(run, spark, small_dir, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        catalog.get_named_queries()
    )
    assert "|ticker" in run(f"query latest_tracked_bars --data {small_dir}")
    run(f"query latest_tracked_bars --data {small_dir} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("query nonesuch --data .", "there is no query"),
        (
            "stream land --lake . --topic kafka://broker.example",
            "not the address of a topic",
        ),
        (
            "publish-ticks --data . --topic parquet:archive",
            "not the address of a topic",
        ),
        ("daily-run --lake . --data . --now tomorrow", "invalid instant"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert complaint in capsys.readouterr().err
