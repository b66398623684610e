"""Run one of the library's jobs and show the first rows of its result."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from churnlab import plans, streaming
from churnlab.session import build_session
from churnlab.sources.tables import store
from churnlab.workspace import scratch_space

# Option parsers by job parameter type. Parameters of other types can only be set from Python.
PARSERS = {
    str: str,
    str | None: str,
    int: int,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions listed in each job module's ``JOBS``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, with its docstring as help and its parameters as options.

    ``run_date`` and ``run_time`` default to the current UTC date and time.
    """
    now = datetime.now(UTC)
    time_defaults = {"run_date": now.date(), "run_time": now}
    parser = argparse.ArgumentParser("churnlab", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--save-as", help="also write the result as a new Parquet table here"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation in PARSERS:
                is_required = parameter.default is parameter.empty
                default = (
                    "now" if parameter.name in time_defaults else parameter.default
                )
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=PARSERS[parameter.annotation],
                    required=is_required,
                    default=time_defaults.get(parameter.name, argparse.SUPPRESS),
                    help=None if is_required else f"default: {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("churnlab").setLevel(logging.INFO)
    spark = build_session(f"churnlab {job.__name__}")
    with scratch_space(spark):
        result = job(spark, **options)
        (store(result, save_as) if save_as else result).show(30, truncate=40)
