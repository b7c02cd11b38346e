"""CLI: `refresh`, `repair` and `load-csv` maintain the lookup table; `run` and `list` expose the named jobs."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from devicebook.lookup import maintenance
from devicebook.lookup.journal import refresh_with_journal
from devicebook.lookup.refresh import prepare_lookup, refresh_lookup
from devicebook.lookup.worklist import Source
from devicebook.parsing.community import CommunityRules
from devicebook.parsing.records import Parser
from devicebook.parsing.rules import RuleSet
from devicebook.plans.catalogue import discover_jobs, get_job_summary
from devicebook.schema import LOOKUP_SCHEMA
from devicebook.session import build_session
from devicebook.settings import RefreshSettings, SettingsError
from devicebook.sources.csv_files import load_csv
from devicebook.sources.tables import (
    register_external_table,
    create_namespace,
    describe_table,
    open_table,
)
from devicebook.sources.writing import TableNotEmptyError, WriteMode

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Progress is logged to standard error, and results are printed to standard output."""
    parser = _build_argument_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("devicebook").setLevel(logging.INFO)
    try:
        options.command(options)
    except (SettingsError, TableNotEmptyError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="devicebook", description="Keep and use a user-agent lookup on Spark."
    )
    commands = parser.add_subparsers(required=True)

    lookup = argparse.ArgumentParser(add_help=False)
    lookup.add_argument(
        "--settings",
        help="a JSON file; by default settings come from DEVICEBOOK_* variables",
    )
    rules = lookup.add_mutually_exclusive_group()
    rules.add_argument(
        "--rules",
        help="a rule table, by name or path; by default the bundled real-world rules",
    )
    rules.add_argument(
        "--community-rules",
        help="a local rule file in the community's regexes.yaml format",
    )

    refresh = commands.add_parser(
        "refresh", parents=[lookup], help="append the agents that the lookup lacks"
    )
    refresh.add_argument(
        "--rebuild",
        action="store_true",
        help="replace the lookup by parsing all agents anew",
    )
    refresh.add_argument(
        "--journal",
        help="load in ordered batches, and record each of them in this table",
    )
    refresh.set_defaults(command=_refresh)

    repair = commands.add_parser(
        "repair", parents=[lookup], help="mend what append-only refreshes leave behind"
    )
    repair.add_argument("repair", choices=("backfill", "upsert", "reparse", "compact"))
    repair.set_defaults(command=_repair)

    load = commands.add_parser(
        "load-csv", help="load CSV files with headers into a table"
    )
    load.add_argument(
        "path", help="a file, folder or pattern on any Hadoop file system"
    )
    load.add_argument("table")
    load.add_argument(
        "--location",
        help="the folder of the table's namespace, if the catalog doesn't know it",
    )
    load.add_argument(
        "--adopt-folder",
        help="the folder of the table's files, if the catalog doesn't know the table",
    )
    load.add_argument(
        "--mode",
        choices=[mode.value for mode in WriteMode],
        default=WriteMode.EMPTY.value,
    )
    load.add_argument(
        "--any-columns",
        action="store_true",
        help="use the table's columns, or detect a new table's",
    )
    load.set_defaults(command=_load_csv)

    run = commands.add_parser("run", help="run a named job on a folder of tables")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    run.set_defaults(command=_run)

    commands.add_parser("list", help="list the named jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _load_settings(options: argparse.Namespace) -> RefreshSettings:
    if options.settings:
        return RefreshSettings.from_mapping(
            json.loads(Path(options.settings).read_text(encoding="utf-8"))
        )
    return RefreshSettings.from_environment()


def _build_agent_parser(spark: SparkSession, options: argparse.Namespace) -> Parser:
    if options.rules:
        return RuleSet.load(open_table(spark, options.rules))
    if options.community_rules:
        return CommunityRules.from_file(spark, options.community_rules)
    return CommunityRules(spark)


def _refresh(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    spark = build_session()
    settings = replace(settings, rebuild=settings.rebuild or options.rebuild)
    refresh_fn = (
        partial(refresh_with_journal, journal=options.journal)
        if options.journal
        else refresh_lookup
    )
    _report(
        spark,
        settings.destination,
        **asdict(refresh_fn(spark, settings, _build_agent_parser(spark, options))),
    )


def _repair(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    spark = build_session()
    table = settings.destination
    _, table_existed = prepare_lookup(spark, settings)
    if not table_existed:
        raise SettingsError(
            f"there is nothing to repair, because {table} has never been loaded"
        )
    if options.repair == "compact":
        rows_written = maintenance.compact(spark, table)
    elif options.repair == "reparse":
        rows_written = maintenance.reparse(
            spark, table, _build_agent_parser(spark, options)
        )
    else:
        repair_fn = (
            maintenance.backfill
            if options.repair == "backfill"
            else maintenance.upsert_last_seen
        )
        sources = [Source.open(spark, source) for source in settings.sources]
        rows_written = repair_fn(
            spark, table, sources, _build_agent_parser(spark, options)
        )
    _report(spark, table, rows_written=rows_written)


def _load_csv(options: argparse.Namespace) -> None:
    spark = build_session()
    if namespace := options.table.rpartition(".")[0]:
        create_namespace(spark, namespace, options.location)
    if options.adopt_folder:
        register_external_table(spark, options.table, options.adopt_folder)
    schema = None if options.any_columns else LOOKUP_SCHEMA
    rows_written = load_csv(spark, options.path, options.table, options.mode, schema)
    _report(spark, options.table, rows_written=rows_written)


def _report(spark: SparkSession, table: str, **figures: object) -> None:
    print(json.dumps(figures, default=str))
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        location = describe_table(spark, table)["location"]
        log.warning(
            "Without a metastore, %s is forgotten on exit. To go on with it, adopt %s",
            table,
            location,
        )


def _run(options: argparse.Namespace) -> None:
    result = discover_jobs()[options.job](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {get_job_summary(job)}")
