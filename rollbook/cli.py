"""Command-line interface for building the dashboard, importing a master file and running queries."""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError
from rollbook.plans.dashboard import Provenance, recompute_dashboard, refresh_dashboard
from rollbook.plans.master_import import import_master
from rollbook.plans.snapshot import master_from_files, publish_master, read_snapshot
from rollbook.queries import all_queries
from rollbook.queries.inputs import DEFAULT_QUERY_SETTINGS, consumer_domains
from rollbook.session import build_session
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.exports import scan_folder
from rollbook.sources.master_csv import load_master_csv
from rollbook.sources.tables import (
    has_table,
    read_table_or_empty,
    read_table,
    table_path,
)
from rollbook.sources.versions import VersionStore, publish_table, read_published

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except RollbookError as error:
        print(f"rollbook: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--output", required=True, help="folder to publish in")
    common_parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        metavar="PATTERN",
        help="a Spark datetime pattern to accept besides ISO, such as 'dd/MM/yyyy'; repeatable",
    )
    report_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    add_report_arg = report_parser.add_argument
    add_report_arg("--data", required=True, help="folder with the input tables")
    add_report_arg(
        "--internal-domain",
        default=DEFAULT_SETTINGS.internal_domain,
        help="staff's domain",
    )
    add_report_arg(
        "--cutover",
        default=DEFAULT_SETTINGS.cutover,
        help="day of the platform move",
        **_DATE_ARG_OPTIONS,
    )
    add_report_arg(
        "--recent-days",
        default=DEFAULT_SETTINGS.recent_days,
        type=int,
        help="short company window",
    )

    parser = argparse.ArgumentParser(
        "rollbook", description="Course-enrollment analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    dashboard_parser = subparsers.add_parser(
        "dashboard", parents=[report_parser], help="publish the five reports"
    )
    dashboard_parser.set_defaults(run=_run_dashboard)
    dashboard_parser.add_argument(
        "--as-of",
        help="last day of the current periods; today by default",
        **_DATE_ARG_OPTIONS,
    )
    source_group = dashboard_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--offline", action="store_true", help="report on the existing master"
    )
    source_group.add_argument(
        "--exports", help="report on this CSV or ZIP file, or a folder of them"
    )
    source_group.add_argument(
        "--master-csv", help="report on what master_csv_save put in this folder"
    )
    source_group.add_argument(
        "--cleaned", help="report on what clean_enrollments put in this folder"
    )

    import_parser = subparsers.add_parser(
        "import", parents=[common_parser], help="make one CSV file the master"
    )
    import_parser.set_defaults(run=_run_import)
    import_parser.add_argument("file", help="the export, of any size")

    query_parser = subparsers.add_parser(
        "query", parents=[report_parser], help="publish one query's result"
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `rollbook list`"
    )
    query_parser.add_argument(
        "--as-of",
        default=DEFAULT_QUERY_SETTINGS.as_of,
        help="by default %(default)s",
        **_DATE_ARG_OPTIONS,
    )
    query_parser.add_argument(
        "--exports", help="a folder of files for csv_scan or zip_csv_scan to read"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    formats = tuple(args.time_format)
    settings = Settings(
        args.internal_domain, args.cutover, args.as_of, time_formats=formats
    )
    return settings.with_recent_days(args.recent_days).pinned()


def _print_values(values: Mapping[str, object]) -> None:
    for name, value in values.items():
        print(f"{name}: {value}")


def _run_dashboard(args: argparse.Namespace) -> None:
    spark, settings = build_session(), _settings(args)
    domains = consumer_domains(spark, args.data)
    if args.offline or args.exports or args.master_csv or args.cleaned:
        master_df, provenance = _resolve_master(spark, args, settings)
        summary_df = recompute_dashboard(
            master_df, args.output, domains, settings, provenance
        )
    else:
        downloads_df = read_table_or_empty(spark, args.data, "export_archives")
        saved_exports_df = read_table_or_empty(spark, args.data, "saved_exports")
        summary_df = refresh_dashboard(
            downloads_df, saved_exports_df, args.output, domains, settings
        )
        provenance = read_snapshot(spark, f"{args.output}/master").provenance()
    metrics = summary_df.first().asDict()
    _print_values(
        {
            **metrics,
            **provenance,
            "reports": VersionStore(spark, f"{args.output}/reports").latest(),
        }
    )
    if stale_count := provenance.get("earlier_download", 0) + provenance.get(
        "saved_copy", 0
    ):
        print(
            f"rollbook: {stale_count} of the reports fell back on an older copy",
            file=sys.stderr,
        )
    if metrics["total_rows"] and not metrics["date_range"]:
        print(
            "rollbook: no enrollment date could be read; see --time-format",
            file=sys.stderr,
        )


def _resolve_master(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> tuple[DataFrame, Provenance]:
    """Return the master DataFrame to report on and its provenance.

    Defaults to the latest refreshed or imported master, falling back to the data directory's table.
    Export and master CSV files are first published as the new master so they are parsed only once.
    """
    if args.cleaned:
        return read_published(spark, args.cleaned), {"master": args.cleaned}
    root = f"{args.output}/master"
    if args.exports:
        scan = scan_folder(spark, args.exports, settings)
        if skipped_count := scan.skipped.count():
            print(f"skipped files: {skipped_count}")
            scan.skipped.show(truncate=False)
        publish_master(master_from_files(scan, args.exports), root)
    elif args.master_csv:
        publish_master(load_master_csv(spark, args.master_csv, settings), root)
    elif VersionStore(spark, root).latest_number() < 0 and has_table(
        spark, args.data, "enrollments"
    ):
        path = table_path(args.data, "enrollments")
        return read_table(spark, args.data, "enrollments"), {"master": path}
    snapshot = read_snapshot(spark, root)
    return snapshot.records, snapshot.provenance()


def _run_import(args: argparse.Namespace) -> None:
    settings = Settings(time_formats=tuple(args.time_format))
    result = import_master(
        build_session(), args.file, f"{args.output}/master", settings
    )
    parse_failures = {
        f"unreadable {column}": count for column, count in result.unreadable.items()
    }
    _print_values(
        {"records": result.records.count(), **parse_failures, "master": result.version}
    )


def _run_query(args: argparse.Namespace) -> None:
    spark = build_session()
    query = all_queries()[args.name]
    output_dir = f"{args.output}/{args.name}"
    available_kwargs = {
        "output_dir": output_dir,
        "settings": _settings(args),
        "exports": args.exports,
    }
    query_kwargs = {
        name: available_kwargs[name]
        for name in available_kwargs.keys() & inspect.signature(query).parameters
    }
    root = f"{args.output}/results/{args.name}"
    publish_table(query(spark, args.data, **query_kwargs), root).show()
    _print_values({"result": VersionStore(spark, root).latest()})


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__}")
