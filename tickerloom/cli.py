"""Build and maintain a directory of financial instruments with Spark."""

import argparse
import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from tickerloom.jobs.adopt import import_directory
from tickerloom.jobs.deliveries import catch_up, ingest_deliveries
from tickerloom.jobs.export import FORMAT_OPTIONS, export
from tickerloom.jobs.ingest import ingest
from tickerloom.jobs.refresh import backfill, configured_run, open_store, refresh
from tickerloom.jobs.resume import RunCheckpoint, resumable_refresh
from tickerloom.jobs.schedule import run_schedule
from tickerloom.logs import json_log, logged_run, read_run_log
from tickerloom.plans.discovery import configured_hits
from tickerloom.plans.keywords import batched_keywords
from tickerloom.plans.run_log import summarize_runs
from tickerloom.queries.catalog import all_queries
from tickerloom.session import build_session
from tickerloom.settings import (
    DEFAULT_BATCH_SIZE,
    STORAGE_TYPES,
    RunSettings,
    SettingsError,
    resolve_settings,
)
from tickerloom.sources.landed import read_raw_files
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.dataset import ParquetStore
from tickerloom.storage.versions import SnapshotTable
from tickerloom.streaming.directory import refresh_from_inbox
from tickerloom.streaming.pending import PendingCandidates
from tickerloom.streaming.runner import Inbox
from tickerloom.workspace import temporary_tables

Arguments = argparse.Namespace


def _get_run_options(args: Arguments) -> dict:
    return {
        field.name: getattr(args, field.name, None) for field in fields(RunSettings)
    }


def _load_settings_and_store(
    spark: SparkSession, args: Arguments
) -> tuple[RunSettings, DirectoryStore]:
    settings = resolve_settings(spark, args.settings, **_get_run_options(args))
    return settings, open_store(
        spark, settings.storage_path, settings.storage_type, settings.database
    )


def _configure_run(spark: SparkSession, args: Arguments, run_date: dt.date | None):
    return configured_run(
        spark, args.inputs, args.settings, run_date, **_get_run_options(args)
    )


def _plan(spark: SparkSession, args: Arguments) -> None:
    """Write the shuffled keyword batches for a run and print the output path."""
    plan = batched_keywords(spark, args.query_length, args.batch_size, args.seed)
    print(SnapshotTable(spark, args.output, plan.schema).replace(plan))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw response files into typed input tables and quarantine invalid lines."""
    ingest(read_raw_files(spark, args.raw), args.output)


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Import an existing directory from Parquet files and print the saved row count per type."""
    settings, store = _load_settings_and_store(spark, args)
    print(import_directory(args.source, store, settings.types))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Append the new valid instruments to the directory."""
    with _configure_run(spark, args, args.run_date) as (settings, feeds, store):
        refresh(feeds, store, settings.types, args.run_date, settings.max_retries)


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Refresh one asset type at a time, resuming the given date's run if it was interrupted."""
    checkpoint = RunCheckpoint(spark, args.ledger, args.run_date)
    with _configure_run(spark, args, args.run_date) as (settings, feeds, store):
        resumable_refresh(
            feeds, store, checkpoint, settings.types, settings.max_retries
        )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill past days, assigning each instrument the date it was first discovered."""
    with _configure_run(spark, args, args.last_day) as (settings, feeds, store):
        date_range = args.first_day, args.last_day
        backfill(
            feeds,
            store,
            *date_range,
            settings.types,
            settings.max_retries,
            settings.weekdays,
        )


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Ingest the raw deliveries for the given days and append newly eligible instruments."""
    _load_settings_and_store(spark, args)
    ingest_deliveries(spark, args.raw, args.days, args.inputs)
    with _configure_run(spark, args, max(args.days)) as (settings, feeds, store):
        catch_up(feeds, store, settings.types, settings.max_retries)


def _schedule(spark: SparkSession, args: Arguments) -> None:
    """Execute the runs due on the given days according to the settings file's weekly schedule."""
    run_schedule(spark, args.inputs, args.days, args.settings, **_get_run_options(args))


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Refresh from search hit files that arrived since the last run; intended for a scheduler."""
    inbox = Inbox(spark, args.inputs, args.files_per_batch)
    with _configure_run(spark, args, args.run_date) as (settings, feeds, store):
        refresh_from_inbox(
            *(inbox, feeds, store, args.checkpoint, settings.types, args.run_date),
            max_retries=settings.max_retries,
            choose_hits=partial(configured_hits, settings=settings),
        )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Process hits, symbol checks and responses in any order; --settle saves enriched candidates."""
    settings, store = _load_settings_and_store(spark, args)
    with logged_run(spark, settings, args.run_date):
        pending = PendingCandidates(
            store, args.checkpoint, settings.types, settings.max_retries
        )
        inbox = Inbox(spark, args.inputs, args.files_per_batch)
        pending.catch_up(inbox, partial(configured_hits, settings=settings))
        if args.settle:
            pending.settle(args.run_date)


def _runs(spark: SparkSession, args: Arguments) -> None:
    """Show the latest runs in a log file or folder, with their completion status."""
    summarize_runs(read_run_log(spark, args.log)).orderBy(
        "started_at", ascending=False
    ).show()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the directory partitioned by asset type and print the output path."""
    settings, store = _load_settings_and_store(spark, args)
    print(export(store, args.export_path, settings.types, args.to))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a dataset into a few sorted files at a new path that supersedes the original."""
    print(ParquetStore(spark, args.storage_path).compact(args.target))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query; show its first rows or write the full result as Parquet."""
    result = all_queries()[args.name](spark, args.inputs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _add_store_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--settings", help="TOML file; its values win over options")
    command.add_argument("--storage-path", help="path or URI of the directory")
    command.add_argument("--storage-type", choices=STORAGE_TYPES)
    command.add_argument("--database", help="for table storage")
    command.add_argument(
        "--types", help="comma list of asset types; default: all seven"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    parser.add_argument(
        "--log-file", help="append the JSON log here instead of to standard error"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    date_kwargs = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        name: str, handler: Callable, reads_inputs: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if reads_inputs:
            command.add_argument(
                "--inputs", required=True, help="folder of the input tables"
            )
        return command

    def add_run_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = add_command(name, handler, reads_inputs=True)
        _add_store_options(command)
        command.add_argument(
            "--query-length", type=int, help="longest keyword whose hits count"
        )
        command.add_argument(
            "--max-retries", type=int, help="attempts below this count"
        )
        command.add_argument("--log-path", help="folder or URI for the run log")
        return command

    command = add_command("plan", _plan)
    command.add_argument("output")
    command.add_argument("--query-length", type=int, default=2)
    command.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    command.add_argument("--seed", type=int, default=0)

    command = add_command("ingest", _ingest)
    command.add_argument("raw", help="folder with one source=<name> folder per source")
    command.add_argument(
        "output", help="folder of the typed tables, which grow with each delivery"
    )

    command = add_command("adopt", _adopt)
    command.add_argument(
        "source", help="Parquet file or dataset with the directory's columns"
    )
    _add_store_options(command)

    add_run_command("refresh", _refresh).add_argument("--run-date", **date_kwargs)

    command = add_run_command("resume", _resume)
    command.add_argument(
        "--ledger", required=True, help="folder for the record of progress"
    )
    command.add_argument("--run-date", required=True, **date_kwargs)

    command = add_run_command("backfill", _backfill)
    command.add_argument("--first-day", **date_kwargs)
    command.add_argument("--last-day", **date_kwargs)

    command = add_run_command("daily", _daily)
    command.add_argument("raw", help="folder with one day=<date> folder per delivery")
    command.add_argument("days", nargs="+", **date_kwargs)

    add_run_command("schedule", _schedule).add_argument(
        "days", nargs="+", **date_kwargs
    )

    for command in (
        add_run_command("follow", _follow),
        watch := add_run_command("watch", _watch),
    ):
        command.add_argument("--checkpoint", required=True)
        command.add_argument("--files-per-batch", type=int)
        command.add_argument("--run-date", **date_kwargs)
    watch.add_argument(
        "--settle", action="store_true", help="no more answers are expected"
    )

    add_command("runs", _runs).add_argument("log")

    command = add_command("export", _export)
    command.add_argument("export_path")
    _add_store_options(command)
    command.add_argument("--to", choices=list(FORMAT_OPTIONS), default="csv")

    command = add_command("compact", _compact)
    command.add_argument("target", help="new path or URI of the dataset")
    command.add_argument("--storage-path", required=True)

    command = add_command("query", _query, reads_inputs=True)
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or build one with the recommended settings."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        with json_log(args.log_file), temporary_tables():
            args.run(spark or build_session(), args)
    except SettingsError as error:
        parser.error(str(error))
