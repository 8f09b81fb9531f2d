"""Command-line interface: ``python -m tabulary list | ingest | run | export | versions | ...``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from tabulary import runner
from tabulary.ingest import ingest_folder
from tabulary.jobs import JOBS
from tabulary.plans.recovery import restore
from tabulary.runtime import build_session
from tabulary.sinks import Warehouse
from tabulary.sinks.versions import VersionUnavailableError

EXIT_JOB_FAILED = 1
EXIT_OFFICES_FAILED = 3

# Options forwarded to the jobs that accept them.
SETTINGS = ("held_files", "force", "max_shrink_percent", "drop_dir", "expire_before")

VERSION_LINE_FORMAT = (
    "{version:<6}{published_on}  {action:<9}{status:<9}{written_rows} rows written"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for job in JOBS:
            print(f"{job.name:<28}{job.kind:<11}{job.summary}")
        return 0
    if args.command == "ingest":
        audit_df = ingest_folder(build_session(), args.drop, args.data)
        counts = dict(audit_df.groupBy("status").count().collect())
        for status in sorted(counts):
            print(f"{status:<28}{counts[status]} files")
        return EXIT_OFFICES_FAILED if "failed" in counts else 0
    if "table" in args:
        try:
            return _manage_versions(args)
        except VersionUnavailableError as error:
            parser.error(str(error))
    try:
        jobs = runner.select_jobs(args.jobs)
    except ValueError as error:
        parser.error(str(error))
    if args.dry_run:
        print("\n".join(f"would {args.command} {job.name}" for job in jobs))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabulary").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse.rstrip("/"), args.run_date)
    if args.command == "export":
        results = runner.export_jobs(jobs, args.data, warehouse)
    else:
        settings = {name: getattr(args, name) for name in SETTINGS if name in args}
        results = runner.run_jobs(
            jobs, args.data, warehouse, args.keep_going, **settings
        )
    return _summarise(results, warehouse)


def _manage_versions(args: argparse.Namespace) -> int:
    """Restore or expire versions if requested, then list the table's versions."""
    warehouse = Warehouse(build_session(), args.warehouse.rstrip("/"), args.run_date)
    if args.command == "restore":
        restore(args.table, args.version, args.data, warehouse)
    versions = warehouse.reader(args.table).versions
    orphan_dirs = versions.expire(args.before).left if args.command == "expire" else []
    for entry in versions.listing():
        print(VERSION_LINE_FORMAT.format(**entry))
    for folder in orphan_dirs:
        print(f"no version needs {folder}")
    return 0


def _summarise(results: Sequence[runner.JobResult], warehouse: Warehouse) -> int:
    for result in results:
        counts = f"{result.result_rows} rows, {result.changed_rows} changed"
        print(
            f"{result.job:<28}{result.status:<9}{counts if result.status == 'ok' else ''}"
        )
    for report, count in warehouse.errors.items():
        print(f"{count} failures are listed in the report {report}")
    if any(result.status == "failed" for result in results):
        return EXIT_JOB_FAILED
    return EXIT_OFFICES_FAILED if warehouse.errors else 0


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--warehouse", required=True, help="folder for tables, copies and reports"
    )
    output_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    job_parser.add_argument(
        "jobs", nargs="*", help="job names; all scheduled jobs if none is given"
    )
    job_parser.add_argument("--data", required=True, help="folder of the input tables")
    job_parser.add_argument(
        "--dry-run", action="store_true", help="only say what would run"
    )

    parser = argparse.ArgumentParser(
        prog="tabulary", description="Refresh statistical tables."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list all jobs")
    ingest_parser = commands.add_parser(
        "ingest", help="turn a folder of dropped files into input tables"
    )
    ingest_parser.add_argument(
        "--drop", required=True, help="folder with one subfolder per office"
    )
    ingest_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    run_parser = commands.add_parser(
        "run", parents=[job_parser], help="run jobs and publish their tables"
    )
    run_parser.add_argument(
        "--keep-going", action="store_true", help="go on after a job has failed"
    )
    add_setting = partial(run_parser.add_argument, default=argparse.SUPPRESS)
    add_setting(
        "--held-files", nargs="*", help="names of files that the mirror must not copy"
    )
    add_setting(
        "--force", action="store_true", help="mirror files even if they seem unchanged"
    )
    add_setting(
        "--max-shrink-percent",
        type=float,
        help="share of rows a replaced table may lose",
    )
    add_setting("--drop-dir", help="folder tree for stream_publish_drops to follow")
    add_setting(
        "--expire-before", type=date.fromisoformat, help="cut-off for versions of tabs"
    )
    commands.add_parser(
        "export", parents=[job_parser], help="save results as CSV; publish nothing"
    )

    table_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    table_parser.add_argument("table", help="name of a published table")
    commands.add_parser(
        "versions", parents=[table_parser], help="list a table's versions"
    )
    restore_parser = commands.add_parser(
        "restore", parents=[table_parser], help="publish a kept version again"
    )
    restore_parser.add_argument("version", type=int)
    restore_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    expire_parser = commands.add_parser(
        "expire", parents=[table_parser], help="give up old versions"
    )
    expire_parser.add_argument(
        "--before", type=date.fromisoformat, required=True, help="day of cut-off"
    )
    return parser
