"""Tests for the CLI, using the shared test SparkSession."""

import json

import pytest

from devicebook import cli
from devicebook.plans import shop
from devicebook.plans.catalogue import discover_jobs
from devicebook.sources.datasets import read_table
from devicebook.sources.tables import refresh_and_read_table
from devicebook.sources.writing import write_table
from tests import made_up
from tests.support import to_multiset


@pytest.fixture
def call(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def source(awkward_dir):
    return {
        name: value
        for name, value in vars(shop.source_settings(awkward_dir)).items()
        if value
    }


@pytest.fixture
def destination(table):
    return dict(zip(("namespace", "table"), table.split(".")))


@pytest.fixture
def settings_file(tmp_path, source, destination):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps(
            {"sources": [source], "watermark": {"lookback_days": 1}, **destination}
        )
    )
    return path


def test_refresh_reads_settings_from_env_vars_or_file(
    call, awkward_dir, source, destination, settings_file, monkeypatch
):
    env_vars = {
        **{f"source_{name}": value for name, value in source.items()},
        **destination,
    }
    for name, value in {**env_vars, "watermark_ignore_future": "True"}.items():
        monkeypatch.setenv(f"DEVICEBOOK_{name.upper()}", value)

    first_run = json.loads(
        call("refresh", "--rules", f"{awkward_dir}/agent_rules.parquet")
    )
    second_run = json.loads(call("refresh", "--settings", settings_file))

    assert (first_run["mode"], second_run["mode"], second_run["rows_loaded"]) == (
        "full",
        "incremental",
        0,
    )
    assert first_run["rows_loaded"] == second_run["rows_after"] > 0


def test_repair_commands_report_rows_written(
    spark, call, awkward_dir, table, settings_file
):
    with pytest.raises(SystemExit):
        call("repair", "compact", "--settings", settings_file)
    initial_count = write_table(read_table(spark, awkward_dir, "agent_lookup"), table)

    compacted_count, backfilled_count, upserted_count, reparsed_count = (
        json.loads(call("repair", operation, "--settings", settings_file))[
            "rows_written"
        ]
        for operation in ("compact", "backfill", "upsert", "reparse")
    )
    assert compacted_count < initial_count and backfilled_count > 0
    assert (
        compacted_count + backfilled_count
        < upserted_count
        == reparsed_count
        == refresh_and_read_table(spark, table).count()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_csv_respects_write_mode(spark, call, table, tmp_path, line_end):
    csv_path = tmp_path / "batch.csv"
    csv_path.write_bytes(
        line_end.join(
            [made_up.HEADER, made_up.csv_record('"two\r\nlines\n"'), ""]
        ).encode()
    )

    assert json.loads(call("load-csv", csv_path, table)) == {"rows_written": 1}
    with pytest.raises(SystemExit):
        call("load-csv", csv_path, table)
    call("load-csv", csv_path, table, "--mode", "WRITE_APPEND", "--any-columns")

    loaded_df = refresh_and_read_table(spark, table).select(
        "user_agent", "device_browser_version"
    )
    assert to_multiset(loaded_df) == {("two\r\nlines\n", "17.10"): 2}


def test_named_jobs_can_be_listed_and_run(spark, call, awkward_dir, tmp_path):
    assert [line.partition(": ")[0] for line in call("list").splitlines()] == list(
        discover_jobs()
    )
    call("run", "lookup_quality_audit", awkward_dir, "--output", tmp_path / "audit")
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 7
