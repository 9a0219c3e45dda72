"""Run one of the library's jobs over a bank's raw tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, timedelta

from ledgerpulse.jobs import Job, discover_jobs
from ledgerpulse.learning.training import Holdout
from ledgerpulse.session import build_session
from ledgerpulse.settings import ReportingDates
from ledgerpulse.sources.bank import Bank
from ledgerpulse.sources.schemas import PREPARED_SCHEMAS
from ledgerpulse.streaming.runner import TriggerConfig

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_HOURS_ARG = {"type": lambda text: timedelta(hours=float(text)), "metavar": "HOURS"}

# argparse specs by parameter name, falling back to the default's type. Other options are strings.
_ARGUMENT_SPECS = {
    "boundaries": {**_DATE_ARG, "nargs": "*"},
    "rerun": {**_DATE_ARG, "nargs": "+"},
    "until": _DATE_ARG,
    "folders": {"nargs": "+", "metavar": "FOLDER"},
    "limits": {"type": int, "nargs": "+"},
    date: _DATE_ARG,
    timedelta: _HOURS_ARG,
    int: {"type": int},
    float: {"type": float},
}

_HELP_TEXTS = {
    "output": "folder for the job's tables; default: a new one in spark.checkpoint.dir",
    "every": 'keep running with this trigger interval, such as "1 minute"',
    "rebuild": "a model to build again, with those that depend on it",
    "buckets": "buckets of users per table; default: the number of shuffle partitions",
    "folders": "where to search all Parquet files; default: the raw tables themselves",
    "rerun": "snapshot dates to write again",
    "schema": "catalog schema in which to name the built models",
    **dict.fromkeys(PREPARED_SCHEMAS, "path or table that holds this input ready-made"),
}

# Parameters that take a config object: its class, and each field's CLI option and argparse spec.
_OPTION_GROUPS = {
    "dates": (
        ReportingDates,
        {
            "as_of": ("--as-of", _DATE_ARG),
            "cutoff": ("--cutoff", _DATE_ARG),
            "age_year": ("--age-year", {"type": int}),
        },
    ),
    "holdout": (
        Holdout,
        {
            "start": ("--holdout-start", _DATE_ARG),
            "days": ("--holdout-days", {"type": int}),
        },
    ),
    "pace": (
        TriggerConfig,
        {
            "every": ("--every", {}),
            "files_per_batch": ("--files-per-batch", {"type": int}),
        },
    ),
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of the job's keyword parameters."""

    def add_option(option: str, name: str, default: object, arg_spec: dict) -> None:
        display_default = (
            " ".join(map(str, default)) if isinstance(default, tuple) else default
        )
        help_text = f"default: {display_default}" if default else _HELP_TEXTS.get(name)
        subparser.add_argument(
            option, dest=name, default=default, help=help_text, **arg_spec
        )

    for param in _get_job_parameters(job):
        name, default = param.name, param.default
        if name in _OPTION_GROUPS:
            for field, (option, arg_spec) in _OPTION_GROUPS[name][1].items():
                add_option(option, field, getattr(default, field), arg_spec)
        else:
            arg_spec = _ARGUMENT_SPECS.get(name) or _ARGUMENT_SPECS.get(
                type(default), {}
            )
            add_option(f"--{name.replace('_', '-')}", name, default, arg_spec)


def build_job_kwargs(job: Job, args: argparse.Namespace) -> dict:
    """Build the job's keyword arguments from the parsed CLI arguments."""

    def resolve_value(name: str) -> object:
        if name not in _OPTION_GROUPS:
            return getattr(args, name)
        config_class, fields = _OPTION_GROUPS[name]
        return config_class(**{field: getattr(args, field) for field in fields})

    return {param.name: resolve_value(param.name) for param in _get_job_parameters(job)}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="ledgerpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source", help="folder that holds each raw table as <table>.parquet"
        )
        source_group.add_argument(
            "--database", help="catalog database that holds the raw tables"
        )
        subparser.add_argument(
            "--save", help="new folder to write the result to, instead of showing it"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    source = args.source or Bank.in_catalog(spark, args.database)
    result = args.job(spark, source, **build_job_kwargs(args.job, args))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
