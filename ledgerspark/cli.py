"""CLI: ``python -m ledgerspark <job> <data_dir> [options]``. A job's keyword-only parameters become its options."""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType

from ledgerspark import catalog
from ledgerspark.functions.times import JAKARTA_UTC_OFFSET_HOURS
from ledgerspark.session import build_session
from ledgerspark.sinks.reports import write_csv, write_json_objects, write_report
from ledgerspark.sinks.workbooks import write_workbook

_WRITERS = {
    "parquet": write_report,
    "csv": write_csv,
    "json": write_json_objects,
    "xlsx": write_workbook,
}
_DATE_FORMATS = ("%Y-%m-%d", "%d-%m-%Y", "%Y/%m/%d", "%d/%m/%Y")

# Help text for options shared by several jobs. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "start": "the first day to cover",
    "end": "the last day to cover",
    "run_date": "the day from which default ranges are counted back",
    "run_time": "the time to stamp on changed rows",
    "scheduled_on": "cover the last full week before this day",
    "accounts": "only these Grab accounts",
    "outlets": "only these outlets",
    "branches": "only these branches",
    "merchants": "only these Shopee merchants",
    "managers": "only the merchants of these account managers",
    "portals": "only these brand portals",
    "platforms": "only these of grab, shopee and gofood",
    "loose_status": "count every roster status that mentions live as live",
    "calendar_months": "count every month of the range, with or without trade",
    "rate": "the share of an order that the platform keeps",
    "folder": "read the files in this folder instead of the inbox",
    "append": "add to the shared table instead of replacing its rows",
    "files_per_batch": "take at most this many landed files at a time",
    "output": "the folder to write to",
    "warehouse": "the warehouse's root folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    options = {
        option.name: getattr(args, option.name) for option in catalog.options(args.job)
    }
    try:
        result_df = args.job(
            build_session(settings=dict(args.conf)), args.data_dir, **options
        )
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(2, f"{parser.prog}: error: {exc}\n")
    if args.save:
        _WRITERS[args.format](result_df, args.save, args.job.__name__)
    if args.show:
        result_df.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerspark", description="Run a reporting job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in sorted(catalog.discover_jobs().items()):
        subparser = subparsers.add_parser(
            name, help=catalog.get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many result rows",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also write the result into this folder"
        )
        subparser.add_argument(
            "--format",
            choices=_WRITERS,
            default="parquet",
            help="the format to save it in",
        )
        subparser.add_argument(
            "--conf",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="a Spark setting",
        )
        for option in catalog.options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_argparse_kwargs(option)
            )
    return parser


def typed_date(text: str) -> date:
    """Parse a day-first or year-first date, or the keyword ``today``."""
    if text == "today":
        return _now_jakarta().date()
    for date_format in _DATE_FORMATS:
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    raise argparse.ArgumentTypeError(
        f"{text!r} is not a date like 2026-02-01 or 01/02/2026"
    )


def _now_jakarta() -> datetime:
    return (datetime.now(UTC) + timedelta(hours=JAKARTA_UTC_OFFSET_HOURS)).replace(
        tzinfo=None, microsecond=0
    )


def _argparse_kwargs(option: inspect.Parameter) -> dict:
    """Build the ``add_argument`` kwargs for a job's keyword-only parameter from its type annotation."""
    option_type = option.annotation
    if isinstance(option_type, UnionType):
        [option_type] = set(typing.get_args(option_type)) - {NoneType}
    help_text = _OPTION_HELP.get(option.name, "")
    if option_type is bool:
        return {"action": "store_true", "help": help_text}
    default = {"run_date": _now_jakarta().date(), "run_time": _now_jakarta()}.get(
        option.name, option.default
    )
    kwargs = {
        "default": default,
        "help": help_text if default is None else f"{help_text} (default: {default})",
    }
    if typing.get_origin(option_type) is Sequence:
        return kwargs | {"nargs": "+", "metavar": "NAME"}
    return kwargs | {
        "type": {date: typed_date, datetime: datetime.fromisoformat}.get(
            option_type, option_type
        )
    }
