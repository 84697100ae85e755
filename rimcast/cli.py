"""Command-line interface: ``python -m rimcast JOB --data DIR --output DIR [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rimcast import jobs, streaming
from rimcast.session import build_session
from rimcast.sources.tables import Warehouse

Job = Callable[..., DataFrame]

_OPTION_TYPES = {
    date: {"type": date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def discover_jobs() -> dict[str, Job]:
    """Return the jobs in the ``jobs`` and ``streaming`` packages, keyed by name."""
    return find_jobs_in_modules(
        import_module(module_info.name)
        for package in (jobs, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def find_jobs_in_modules(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    job_registry: Mapping[str, Job] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="rimcast", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((job_registry or discover_jobs()).items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of inputs"
        )
        command.add_argument(
            "--output", dest="output_dir", required=True, help="folder of results"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print (20)"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help=f"default: {param.default}" if param.default else None,
                    **_OPTION_TYPES.get(param.annotation, {"type": param.annotation}),
                )
    return parser


def run(
    spark: SparkSession, job: Job, data_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run a job. If it takes no ``output_dir``, write its result to a table named after it."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir, **options)
    result = job(spark, data_dir, **options)
    return Warehouse(spark, output_dir).table(job.__name__).replace(result)


def main(
    argv: Sequence[str] | None = None, job_registry: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(job_registry).parse_args(argv))
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = run(build_session(), **options)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
