"""Command-line interface: ``python -m tillroll JOB [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync. Dataclass
settings, such as a study's scope and design, are expanded into one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tillroll import streaming
from tillroll.functions.dates import Period
from tillroll.plans import customers, experiments, pilots, quality, sales, stores
from tillroll.session import open_session
from tillroll.sources.sinks import write_table
from tillroll.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (sales, customers, stores, experiments, pilots, quality, streaming)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        warehouse = Warehouse(args.folder, dict(args.table), dict(args.column))
        settings = job_settings(job, args)
    except ValueError as error:
        parser.error(str(error))

    result_df = job(open_session(args.job), warehouse, **settings)
    if args.output and "output" not in settings:
        result_df = write_table(result_df, args.output, args.job)
    result_df.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--folder", help="folder of Parquet tables; default: use the catalog"
        )
        for object_type in ("table", "column"):
            subparser.add_argument(
                f"--{object_type}",
                nargs=2,
                action="append",
                default=[],
                metavar=(object_type.upper(), "NAME"),
                help=f"read a {object_type} under another name; may be repeated",
            )
        subparser.add_argument("--output", help="folder for the job's result")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: 20"
        )
        for param, (param_type, default) in _get_keyword_params(job).items():
            if _is_option_group(default):
                for field, field_type in get_type_hints(type(default)).items():
                    _add_option(subparser, field, field_type, getattr(default, field))
            elif param != "output":
                _add_option(subparser, param, param_type, default)
    return parser


def job_settings(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed command-line arguments."""
    settings = {}
    for param, (_, default) in _get_keyword_params(job).items():
        if _is_option_group(default):
            field_names = [field.name for field in dataclasses.fields(default)]
            settings[param] = type(default)(
                **{name: getattr(args, name) for name in field_names}
            )
        else:
            settings[param] = getattr(args, param)
    return settings


def period(text: str) -> Period:
    """Parse ``FIRST..LAST`` as an inclusive range of ISO dates."""
    first, _, last = text.partition("..")
    return Period.through(first, last)


def _get_keyword_params(job: Job) -> dict[str, tuple[Any, Any]]:
    hints = get_type_hints(job)
    return {
        name: (hints[name], default)
        for name, default in (job.__kwdefaults__ or {}).items()
    }


def _is_option_group(default: Any) -> bool:
    return dataclasses.is_dataclass(default) and not isinstance(default, Period)


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    if isinstance(kind, UnionType):
        (kind,) = set(get_args(kind)) - {NoneType}
    converters = {Period: period, date: date.fromisoformat}
    if kind is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(kind) in (Sequence, tuple):
        item_type = get_args(kind)[0]
        kwargs = {"type": converters.get(item_type, item_type), "nargs": "+"}
    else:
        kwargs = {"type": converters.get(kind, kind)}
    display_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help=f"default: {display_default}", **kwargs
    )
