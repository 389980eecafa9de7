"""Run any job or report from a shell or a scheduler. Job parameters are exposed as command-line options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from playledger.jobs import Job, discover_jobs
from playledger.operators.checks import DataQualityError
from playledger.plans.export import EmptyExportError
from playledger.session import start_session
from playledger.sources.arrivals import DeliveryRefused
from playledger.sources.catalog import InvalidQueryError
from playledger.sources.tables import TableInFlux

log = logging.getLogger("playledger")

# Scheduled runs default to strict mode and require an explicit reference date or time.
_SCHEDULED_DEFAULTS = {
    "strict": True,
    "as_of": inspect.Parameter.empty,
    "published_on": inspect.Parameter.empty,
}

_OPTION_HELP = {
    "out_dir": "folder for what the job stores",
    "marts_dir": "folder of built marts, to read instead of deriving them from the feeds",
    "models_dir": "folder in which a training job stored its model",
    "strict": "exit with 1 if the job finds a fault",
    "loaded_before": "leave the rows loaded from this date on for a later run",
    "database": "catalog database in which to offer the tables of --out-dir",
    "first_day": "first date to cover, as YYYY-MM-DD",
    "last_day": "last date to cover, as YYYY-MM-DD",
    "files_per_batch": "most files of a feed in one micro-batch",
    "every_seconds": "keep running and look for new files this often",
    "thresholds": "JSON object that overrides some of these",
    "tests": "JSON list of test definitions like these",
    "expected": "JSON object with a low and a high bound per check",
}


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_option_converter(annotation: type) -> Callable:
    """Return the option parser for a type annotation. Sequences, mappings and dataclasses are parsed from JSON."""
    if isinstance(annotation, UnionType):
        return _get_option_converter(get_args(annotation)[0])
    if get_origin(annotation) is Mapping:
        return json.loads
    if get_origin(annotation) is Sequence:
        return lambda text: [
            _get_option_converter(get_args(annotation)[0])(json.dumps(entry))
            for entry in json.loads(text)
        ]
    if is_dataclass(annotation):
        fields = get_type_hints(annotation)
        return lambda text: annotation(
            **{
                k: _get_option_converter(fields.get(k, str))(v)
                for k, v in json.loads(text).items()
            }
        )
    return {date: date.fromisoformat, datetime: instant}.get(annotation, annotation)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder of the raw feeds")
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = _SCHEDULED_DEFAULTS.get(name, parameter.default)
        help_text = _OPTION_HELP.get(name, name.replace("_", " "))
        if default not in (None, parameter.empty):
            help_text += " [%(default)s]"
        if parameter.annotation is bool:
            parser.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=help_text,
            )
        else:
            converter = _get_option_converter(parameter.annotation)
            required = default is parameter.empty
            parser.add_argument(
                flag, type=converter, default=default, required=required, help=help_text
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=40,
        help="rows to print without --save [40]",
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its description."""
    parser = argparse.ArgumentParser(prog="playledger", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if a check fails or an input is rejected."""
    options = vars(build_parser().parse_args(argv))
    job, save_path, show_rows, spark_conf = (
        options.pop(name) for name in ("job", "save", "show", "conf")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    if options.get("out_dir", "") is None:
        log.warning("without --out-dir, nothing that this job stores is kept")
    spark = start_session(
        settings=dict(setting.split("=", 1) for setting in spark_conf)
    )
    try:
        result_df = job(spark, **options)
    except (
        DataQualityError,
        DeliveryRefused,
        FileNotFoundError,
        EmptyExportError,
        InvalidQueryError,
        TableInFlux,
    ) as error:
        log.error("%s", error)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(show_rows, truncate=False)
    return 0
