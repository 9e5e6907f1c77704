"""Argument definitions for the CLI subcommands."""

from __future__ import annotations

from argparse import ArgumentParser
from datetime import date, datetime

from practice_marts.cli import building, checking, loading, reading, upkeep
from practice_marts.cli.reports import get_reports
from practice_marts.intervals import utc_now
from practice_marts.monitoring.freshness import STALE_AFTER_HOURS
from practice_marts.registry import discover_queries
from practice_marts.sources.catalog import CatalogWarehouse
from practice_marts.sources.table import FILE_FORMATS


def build_parser() -> ArgumentParser:
    """Build the CLI parser, which stores the selected handler function in ``command``.

    Each subcommand takes its name and help text from its handler's name and docstring.
    """
    arg_builders_by_command = {
        loading.load_delivery: (_warehouse, _folder),
        loading.load_pulls: (_warehouse, _folder),
        loading.load_pushes: (_warehouse, _folder),
        loading.load_text: (_warehouse, _folder, _strict),
        loading.gather: (_warehouse,),
        loading.recover: (_warehouse,),
        building.nightly: (_target, _source, _dates, _run_options, _enforce),
        building.transform: (_target, _source, _dates, _run_options, _enforce),
        building.preview: (_target, _source, _dates, _rows),
        building.publish: (_warehouse, _source, _dates, _rows),
        building.catch_up: (_warehouse, _table, _enforce),
        building.backfill: (_target, _source, _backfill),
        building.merge: (_warehouse, _folder),
        building.upsert: (_warehouse, _folder),
        building.stream: (_warehouse, _stream, _folder),
        building.plan: (_warehouse, _environment),
        building.apply: (_warehouse, _environment, _source, _enforce),
        building.promote: (_warehouse, _environment),
        checking.freshness: (_source, _run_time, _stale_after, _enforce),
        checking.audit: (_target, _enforce),
        checking.validate: (_target, _enforce),
        checking.quarantine: (_warehouse, _source),
        reading.show: (_warehouse, _table, _selection, _rows),
        reading.history: (_warehouse, _table),
        reading.sql: (_warehouse, _statement, _rows),
        reading.report: (_warehouse, _report, _output, _rows),
        reading.query: (_query, _output, _rows),
        upkeep.tag: (_warehouse, _table, _snapshot_id),
        upkeep.restore: (_warehouse, _table, _version),
        upkeep.compact: (_warehouse, _table, _file_size),
        upkeep.erase: (_warehouse, _folder),
        upkeep.expire: (_warehouse, _table, _horizon),
    }
    parser = ArgumentParser(
        prog="practice-marts", description="Daily marts of practice sessions."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_builders in arg_builders_by_command.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_args in arg_builders:
            add_args(subparser)
    return parser


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    _add_folder_args(parser)
    _run_time(parser)


def _target(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", help="folder that holds the tables")
    target_group.add_argument("--catalog", help="Spark catalog that holds the tables")
    _add_folder_args(parser)
    parser.add_argument(
        "--table-format",
        default=CatalogWarehouse.table_format,
        help="of new tables in a catalog",
    )
    parser.add_argument(
        "--property",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="of new tables in a catalog",
    )
    _run_time(parser)


def _add_folder_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--listed",
        action="store_true",
        help="keep the folder's tables listed in Spark's catalog",
    )
    parser.add_argument(
        "--file-format",
        choices=FILE_FORMATS,
        default="parquet",
        help="of new tables in a folder",
    )


def _run_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, in UTC",
    )


def _source(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="raw sessions: Parquet files, or a warehouse table's path"
    )
    source_group.add_argument(
        "--catalog-table", help="raw sessions: a table in a Spark catalog"
    )
    parser.add_argument(
        "--pull-layout",
        action="store_true",
        help="the source has the nightly pulls' columns",
    )


def _dates(parser: ArgumentParser) -> None:
    date_group = parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--lookback", type=int, default=0, help="days to rebuild besides yesterday"
    )
    date_group.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("START", "END")
    )
    date_group.add_argument("--all-dates", action="store_true")


def _run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--literal-bounds",
        action="store_true",
        help="end the interval at 00:00 of its last day",
    )
    parser.add_argument(
        "--check-dates-only",
        action="store_true",
        help="check the rebuilt dates, not whole tables",
    )


def _stale_after(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stale-after", type=float, default=STALE_AFTER_HOURS, metavar="HOURS"
    )


def _enforce(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--enforce", action="store_true", help="exit with 1 if a check fails"
    )


def _backfill(parser: ArgumentParser) -> None:
    parser.add_argument("name")
    parser.add_argument("start", type=date.fromisoformat)
    parser.add_argument("end", type=date.fromisoformat)


def _folder(parser: ArgumentParser) -> None:
    parser.add_argument("folder", type=lambda path: path.rstrip("/"))


def _strict(parser: ArgumentParser) -> None:
    parser.add_argument("--strict", action="store_true", help="fail on any bad value")


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=building.STREAMS)
    parser.add_argument(
        "--progress", required=True, help="shared folder for the saved progress"
    )
    parser.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up, then stop"
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="default: all new files in one batch"
    )


def _table(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="such as raw.sessions")


def _selection(parser: ArgumentParser) -> None:
    parser.add_argument("--where", help="a condition in Spark SQL")
    version_group = parser.add_mutually_exclusive_group()
    version_group.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a time in UTC"
    )
    version_group.add_argument("--snapshot", type=int, help="a snapshot id")
    version_group.add_argument("--version", type=int, help="a version number")


def _version(parser: ArgumentParser) -> None:
    parser.add_argument("version", type=int)


def _file_size(parser: ArgumentParser) -> None:
    parser.add_argument("--target-bytes", type=int, help="default: up to 128 MiB")


def _snapshot_id(parser: ArgumentParser) -> None:
    parser.add_argument("snapshot_id", type=int)


def _environment(parser: ArgumentParser) -> None:
    parser.add_argument("environment", help="production, or any other name")


def _horizon(parser: ArgumentParser) -> None:
    parser.add_argument("horizon", type=datetime.fromisoformat, help="a time in UTC")


def _statement(parser: ArgumentParser) -> None:
    parser.add_argument("statement")


def _report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=get_reports(utc_now()), metavar="NAME", help="%(choices)s"
    )


def _query(parser: ArgumentParser) -> None:
    query_names = sorted(discover_queries())
    parser.add_argument("name", choices=query_names, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "data_dir", help="folder with practice_log.parquet and the other inputs"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the result, as Parquet")


def _rows(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
