"""Command-line interface: ``python -m isotherm JOB --source FOLDER [--output FOLDER] ...``.

Each job's options are derived from its function signature.
"""

import argparse
import inspect
import re
import signal
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timedelta

from isotherm.functions.clock import current_time
from isotherm.jobs import Job, all_jobs
from isotherm.rules import Rules
from isotherm.session import build_session
from isotherm.sources.storage import Folder
from isotherm.sources.tables import SnapshotTable
from isotherm.streaming import StreamOptions

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``10s``, ``1.5m``, ``2h`` or ``7d``."""
    if not (match := re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)):
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: float(match[1])})


def as_of(text: str) -> datetime | None:
    """Parse an ISO timestamp, ``now``, or ``arrival`` (use each alert's own arrival time)."""
    if text == "arrival":
        return None
    return current_time() if text == "now" else datetime.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    timedelta: {"type": duration},
    timedelta | None: {"type": duration},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[datetime] | None: {"type": datetime.fromisoformat, "nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="isotherm", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def get_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for ``options.job`` from the parsed options."""
    values = vars(options)
    if "window" in values:
        values = values | {
            "rules": Rules(
                **{field.name: values[field.name] for field in fields(Rules)}
            )
        }
    if "every" in values:
        stream_options = StreamOptions(
            every=options.every,
            late_every=options.late_every,
            reader=dict(options.reader),
            forward_to=options.forward_to,
        )
        values = values | {"options": stream_options}
    return {
        name: values[name]
        for name in list(inspect.signature(options.job).parameters)[1:]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. Without ``--output``, show the first rows and do not save the result."""
    options = build_parser().parse_args(argv)
    job_kwargs = get_job_arguments(options)
    spark = build_session()
    if (
        stream_options := job_kwargs.get("options")
    ) and stream_options.every is not None:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stream_options.stop.set())

    result_df = options.job(spark, **job_kwargs)
    if options.output is None:
        result_df.show(truncate=60)
    elif "output" not in job_kwargs:
        SnapshotTable(Folder(spark, options.output) / options.job.__name__).replace(
            result_df
        )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    add = parser.add_argument
    add("--source", required=True, help="input folder, or kafka://host:port")
    add("--output", help="folder for tables, topics and checkpoints")
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name == "rules":
            rules = parameter.default
            add(
                "--window",
                type=duration,
                default=rules.window,
                help="reach of a match, as in 10s",
            )
            add(
                "--lookback",
                type=duration,
                default=rules.lookback,
                help="age of a recent alert",
            )
            # A streaming job can only resume with unchanged rules, and "now" changes on every run.
            default_as_of = "arrival" if "options" in parameters else "now"
            add(
                "--as-of",
                type=as_of,
                default=default_as_of,
                help=f"ISO time, now or arrival ({default_as_of})",
            )
            add(
                "--alert-type",
                default=rules.alert_type,
                help="the type that counts as red",
            )
        elif name == "options":
            add(
                "--every",
                type=duration,
                help="keep running, with micro-batches this far apart",
            )
            late_help = "time between searches for the pairs of late records"
            add(
                "--late-every",
                type=duration,
                default=StreamOptions.late_every,
                help=late_help,
            )
            add(
                "--reader",
                type=setting,
                action="append",
                default=[],
                help="source KEY=VALUE",
            )
            add(
                "--forward-to",
                help="kafka://host:port that also gets the published records",
            )
        elif name not in ("spark", "source", "output"):
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            add(
                flag,
                default=default,
                help=f"({default})",
                **OPTION_TYPES[parameter.annotation],
            )
