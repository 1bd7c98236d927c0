"""Command-line interface. Each command exits with 1 if its data fails validation, so a scheduler can alert on it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from tallydock.feeds import FEEDS
from tallydock.jobs import discover_jobs
from tallydock.operators.validation import Feed
from tallydock.plans.ingest.loads import ingest_csv, loaded_export_date
from tallydock.plans.models.layers import build_all_layers, read_stored_raw_tables
from tallydock.plans.quality.suite import run_checks
from tallydock.plans.runs.builds import build_stored_tables, serving_date
from tallydock.plans.runs.daily import PUBLISHED, refresh_from_csv
from tallydock.plans.runs.lenient import reconcile_valid_records, reconcile_inbox
from tallydock.session import build_session
from tallydock.sources.exports import read_export
from tallydock.sources.warehouse import Warehouse


def load(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Atomically replace the raw tables from one or both CSV exports."""
    dates = [options.date] if options.date else []
    [load_results] = ingest_csv(warehouse, _get_export_paths(options), dates=dates)
    print(*load_results, sep="\n")
    return all(result.accepted for result in load_results)


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run the daily pipeline: load both exports, stage, match, validate, and publish the marts."""
    [result] = refresh_from_csv(warehouse, {options.date: _get_export_paths(options)})
    print(
        *result.loads,
        f"{result.export_date}: {result.status}; readers see {result.serving_date or 'nothing'}",
        sep="\n",
    )
    return result.status == PUBLISHED


def build(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Build, validate and publish the marts from the raw tables that are already loaded."""
    report = build_stored_tables(warehouse)
    print(
        "Published"
        if report.passed
        else f"Not published: {report.failed_checks} checks failed"
    )
    return report.passed


def salvage(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Publish the marts from the valid records of both exports, and quarantine the invalid ones."""
    paths = _get_export_paths(options).items()
    exports = {feed: read_export(warehouse.spark, path, feed) for feed, path in paths}
    reconcile_valid_records(warehouse, exports)
    return True


def inbox(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Publish the marts from a directory of small CSV files, skipping invalid files entirely."""
    reconcile_inbox(warehouse, options.folder)
    return True


def check(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run all data quality checks on the loaded raw tables and their downstream models, without publishing."""
    report = run_checks(build_all_layers(read_stored_raw_tables(warehouse.snapshot())))
    report.table(warehouse.spark).show(len(report.outcomes), truncate=False)
    return report.passed


def sql(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Show the first rows of a Spark SQL query over the stored tables."""
    warehouse.publish(*warehouse.snapshot().tables)
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)
    return True


def status(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Show which exports are loaded and published, and which tables are stored."""
    snapshot = warehouse.snapshot()
    for feed in FEEDS:
        print(
            f"{feed.table} holds the export of {loaded_export_date(snapshot, feed) or 'no known date'}"
        )
    print(f"The daily run last published {serving_date(snapshot) or 'nothing'}")
    print("Tables:", *sorted(snapshot.tables))
    return True


def run(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run a report, audit, merge or streaming job by name, and write its output to the results schema."""
    settings = {name: getattr(options, name) for name in options.job.defaults}
    options.job.run(warehouse, options.data or warehouse.location, **settings).show(
        options.rows, truncate=False
    )
    return True


def _get_export_paths(options: argparse.Namespace) -> dict[Feed, str]:
    return {feed: path for feed in FEEDS if (path := getattr(options, feed.name))}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallydock", description="Reconcile orders with warehouse shipments."
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (load, refresh, build, salvage, inbox, check, sql, status):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        parsers[command].set_defaults(command=command)

    for command in (load, refresh, salvage):
        for feed in FEEDS:
            help_text = "a CSV file, or a folder of parts with the same header"
            parsers[command].add_argument(
                f"--{feed.name}", required=command is not load, help=help_text
            )
    parsers[refresh].add_argument(
        "--date", type=date.fromisoformat, required=True, help="the date of the exports"
    )
    parsers[load].add_argument(
        "--date", type=date.fromisoformat, help="the date of the exports"
    )
    parsers[inbox].add_argument(
        "folder", help="holds the folders orders and fulfillment"
    )
    parsers[sql].add_argument("query")
    parsers[sql].add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    _add_job_subcommands(
        subparsers.add_parser(run.__name__, help=run.__doc__, description=run.__doc__)
    )
    return parser


def _add_job_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_parser = subparsers.add_parser(
            name, help=job.description.splitlines()[0], description=job.description
        )
        job_parser.set_defaults(command=run, job=job)
        job_parser.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        job_parser.add_argument(
            "--data",
            help="the folder of input tables; by default the warehouse's raw tables",
        )
        job_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        for setting, default in job.defaults.items():
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            flag = "--" + setting.replace("_", "-")
            job_parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is load and not _get_export_paths(options):
        parser.error("load needs --orders, --fulfillment or both")
    logging.basicConfig(format="%(levelname)s %(message)s")
    return (
        0
        if options.command(Warehouse(build_session(), options.warehouse), options)
        else 1
    )
