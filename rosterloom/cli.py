"""Load faculty rosters into nine linked tables, and report on them."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rosterloom import files
from rosterloom.plans import upkeep
from rosterloom.plans.load import Target, load_rows, load_workbooks
from rosterloom.plans.series import backfill, load_folders
from rosterloom.plans.staging import DEFAULT_SETTINGS, Settings, roster_entries
from rosterloom.quality.checksums import compute_table_checksums
from rosterloom.schema import PROFILES, TABLES
from rosterloom.session import build_session
from rosterloom.sinks.jdbc import JdbcStore
from rosterloom.sinks.journal import FAILED, Outcome, build_outcome_report
from rosterloom.sinks.snapshots import Snapshots
from rosterloom.streaming.running import Schedule
from rosterloom.streaming.workbooks import load_arriving_workbooks

_QUERY_MODULES = (
    "plans.queries",
    "plans.previews",
    "plans.upkeep_queries",
    "quality.queries",
    "reports.queries",
    "network.queries",
    "matching.queries",
    "estimates.queries",
    "models.queries",
)

_OUTPUT_HELP = "write the result to this new Parquet folder"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if it did not fully complete."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"rosterloom {args.command}"
    )
    return args.run(spark, args)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries that run on a data directory, keyed by name."""
    modules = [importlib.import_module(f"rosterloom.{name}") for name in _QUERY_MODULES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    jdbc_options = argparse.ArgumentParser(add_help=False)
    jdbc_options.add_argument("--jdbc-user", default="rosterloom")
    jdbc_options.add_argument("--jdbc-password-file", type=Path)
    jdbc_options.add_argument("--jdbc-schema", help="default: the user's own")

    io_options = argparse.ArgumentParser(add_help=False, parents=[jdbc_options])
    io_options.add_argument("input", help="where the delivery lies")
    io_options.add_argument(
        "target", help="folder for the tables, the quarantine and the journal"
    )
    io_options.add_argument(
        "--jdbc-url", help="keep the tables in this database instead"
    )

    target_options = argparse.ArgumentParser(add_help=False)
    target_options.add_argument("target", help="the folder that loads write to")

    source_options = argparse.ArgumentParser(add_help=False)
    source_options.add_argument("--source-name", default=DEFAULT_SETTINGS.source_name)
    source_options.add_argument(
        "--therapeutic-area", default=DEFAULT_SETTINGS.therapeutic_area
    )

    load_id_options = argparse.ArgumentParser(add_help=False)
    load_id_options.add_argument(
        "--load-id", help="repeat an earlier load's id to finish that load"
    )

    audit_options = argparse.ArgumentParser(add_help=False)
    audit_options.add_argument(
        "--run-time", type=datetime.fromisoformat, help="audit time; default now"
    )

    parser = argparse.ArgumentParser(prog="rosterloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "load", _load, io_options, source_options, load_id_options, audit_options
    )
    add_command(
        "load-rows",
        _load_rows,
        io_options,
        source_options,
        load_id_options,
        audit_options,
    )
    add_command(
        "load-folders", _load_folders, io_options, load_id_options, audit_options
    ).add_argument("configs")
    add_command("backfill", _backfill, io_options, source_options, load_id_options)
    watch_parser = add_command("watch", _watch, io_options, source_options)
    watch_parser.add_argument(
        "--every", help='such as "5 minutes"; default: load what is there and stop'
    )
    watch_parser.add_argument("--files-per-batch", type=int)
    add_command("quarantine", _quarantine, target_options).add_argument(
        "--output", help=_OUTPUT_HELP
    )
    add_command("ledger", _ledger, target_options).add_argument(
        "--output", help=_OUTPUT_HELP
    )
    add_command(
        "provider-numbers", _provider_numbers, io_options, source_options, audit_options
    )
    add_command("snapshots", _snapshots, target_options).add_argument(
        "number", type=int, nargs="?"
    )
    add_command("waive", _waive, target_options).add_argument("load_id")
    add_command("undo", _undo, target_options).add_argument("load_id")
    compact_parser = add_command("compact", _compact, target_options)
    compact_parser.add_argument(
        "--pieces", type=int, help="stop after this many pieces of each table"
    )
    add_command("erase", _erase, target_options).add_argument(
        "people", help="a Parquet table of source_id"
    )
    add_command("retire", _retire, target_options)
    add_command("migrate", _migrate, target_options, jdbc_options).add_argument(
        "--jdbc-url", required=True
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _load(spark: SparkSession, given: argparse.Namespace) -> int:
    """Load a folder of workbooks."""
    target = _build_target(spark, given)
    settings = _build_settings(given)
    outcomes = load_workbooks(
        given.input, target, settings, given.run_time, given.load_id
    )
    return _report_outcomes(spark, outcomes)


def _load_rows(spark: SparkSession, given: argparse.Namespace) -> int:
    """Load a Parquet table of raw rows."""
    raw = _read(spark, given.input)
    target = _build_target(spark, given)
    return _report_outcomes(
        spark,
        load_rows(raw, target, _build_settings(given), given.run_time, given.load_id),
    )


def _load_folders(spark: SparkSession, given: argparse.Namespace) -> int:
    """Load raw rows using per-folder settings from a Parquet config table."""
    raw = _read(spark, given.input)
    configs = _read(spark, given.configs)
    loads = load_folders(
        raw, configs, _build_target(spark, given), given.run_time, given.load_id
    )
    return _report_outcomes(spark, loads.outcomes)


def _backfill(spark: SparkSession, given: argparse.Namespace) -> int:
    """Backfill a store from historical raw rows, as if they had been loaded monthly."""
    raw = _read(spark, given.input)
    target = _build_target(spark, given)
    return _report_outcomes(
        spark, backfill(raw, target, _build_settings(given), given.load_id)
    )


def _watch(spark: SparkSession, given: argparse.Namespace) -> int:
    """Incrementally load new workbooks from a folder."""
    stream_config = Schedule(f"{given.target}/progress", given.every)
    load_arriving_workbooks(
        given.input,
        _build_target(spark, given),
        stream_config,
        _build_settings(given),
        given.files_per_batch,
    ).awaitTermination()
    return 0


def _quarantine(spark: SparkSession, given: argparse.Namespace) -> int:
    """List quarantined records."""
    return _output_result(
        Target.at(spark, given.target).quarantine.report(), given.output
    )


def _ledger(spark: SparkSession, given: argparse.Namespace) -> int:
    """List the ingestion status of each file in the watched folder."""
    target = Target.at(spark, given.target)
    return _output_result(
        target.ledger.report(target.store.read(PROFILES)), given.output
    )


def _provider_numbers(spark: SparkSession, given: argparse.Namespace) -> int:
    """Load people and their provider numbers (NPIs) from a Parquet table of raw rows."""
    entries = roster_entries(_read(spark, given.input), _build_settings(given))
    target = _build_target(spark, given)
    upkeep.load_provider_numbers(target.store, entries, given.run_time)
    target.publish_snapshot()
    return 0


def _snapshots(spark: SparkSession, given: argparse.Namespace) -> int:
    """List snapshots and the loads blocking the next one, or show one snapshot's checksums."""
    target = Target.at(spark, given.target)
    if given.number is not None:
        snapshot = Snapshots(target.store).open(given.number)
        return _output_result(
            compute_table_checksums({table: snapshot.read(table) for table in TABLES}),
            None,
        )
    for load_id in sorted(target.unfinished_loads()):
        print(f"unfinished: {load_id}")
    for snapshot in Snapshots(target.store):
        print(snapshot.number, *snapshot.load_ids)
    return 0


def _waive(spark: SparkSession, given: argparse.Namespace) -> int:
    """Allow snapshots to include a failed load that will never be completed."""
    Target.at(spark, given.target).waive(given.load_id)
    return 0


def _compact(spark: SparkSession, given: argparse.Namespace) -> int:
    """Compact the tables, or resume an interrupted compaction."""
    progress = upkeep.compact(
        Target.at(spark, given.target).store, piece_budget=given.pieces
    )
    for table in progress:
        print(f"{table.table_name}: {table.finished_pieces} of {table.pieces} pieces")
    return int(not all(table.is_complete for table in progress))


def _erase(spark: SparkSession, given: argparse.Namespace) -> int:
    """Permanently erase people's records and print the obsolete folders that must be deleted."""
    results = upkeep.erase(Target.at(spark, given.target), _read(spark, given.people))
    for result in results:
        print(f"{result.table_name}: {result.erased_rows} rows erased", file=sys.stderr)
    if folders := [folder for result in results for folder in result.folders_to_remove]:
        print(*folders, sep="\n")
        print(
            "The erasure is complete once these folders are removed.", file=sys.stderr
        )
    return int(bool(folders))


def _undo(spark: SparkSession, given: argparse.Namespace) -> int:
    """Roll back the latest load."""
    return _report_outcomes(
        spark, upkeep.undo_load(Target.at(spark, given.target), given.load_id)
    )


def _retire(spark: SparkSession, given: argparse.Namespace) -> int:
    """Expire all previous table versions and print the folders that are safe to delete."""
    target = Target.at(spark, given.target)
    target.publish_snapshot()
    for store in (target.store, target.quarantine, target.ledger):
        for folder in upkeep.discard_superseded(store):
            print(folder)
    return 0


def _migrate(spark: SparkSession, given: argparse.Namespace) -> int:
    """Migrate database tables to a folder and reconcile every column."""
    jdbc_store = _build_jdbc_store(spark, given)
    if not (tables := jdbc_store.existing_tables()):
        print("The schema has none of the tables.", file=sys.stderr)
        return 1
    target = Target.at(spark, given.target)
    report = upkeep.migrate(jdbc_store, target.store, tables)
    target.publish_snapshot()
    report.show(report.count(), truncate=False)
    return int(not report.filter("differing_rows > 0").isEmpty())


def _query(spark: SparkSession, given: argparse.Namespace) -> int:
    """Run a built-in query on a data directory."""
    return _output_result(
        get_builtin_queries()[given.name](spark, given.data_dir), given.output
    )


def _output_result(result: DataFrame, output_path: str | None) -> int:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
    return 0


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(files.literal(path))


def _build_settings(given: argparse.Namespace) -> Settings:
    return Settings(given.source_name, given.therapeutic_area)


def _build_jdbc_store(spark: SparkSession, given: argparse.Namespace) -> JdbcStore:
    password = given.jdbc_password_file and given.jdbc_password_file.read_text().rstrip(
        "\n"
    )
    return JdbcStore(
        spark, given.jdbc_url, given.jdbc_user, password, schema=given.jdbc_schema
    )


def _build_target(spark: SparkSession, given: argparse.Namespace) -> Target:
    if not given.jdbc_url:
        return Target.at(spark, given.target)
    store = _build_jdbc_store(spark, given)
    store.create_tables()
    return Target.at(spark, given.target, store)


def _report_outcomes(spark: SparkSession, outcomes: list[Outcome]) -> int:
    if outcomes:
        print(f"Load {outcomes[0].load_id}")
    build_outcome_report(spark, outcomes).drop("load_id", "error").show(truncate=False)
    if any(outcome.status == FAILED for outcome in outcomes):
        print(
            f"To finish the load, repeat with --load-id {outcomes[0].load_id}",
            file=sys.stderr,
        )
        return 1
    return 0
