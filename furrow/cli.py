"""Command-line interface: `furrow JOB DATA_DIR [options]`."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from furrow import filesystem
from furrow.operators.columns import MissingColumns
from furrow.session import build_session, tune_shuffle_partitions

Jobs = dict[str, Callable[..., DataFrame]]

JOB_MODULES = (
    "ingest",
    "panel",
    "files",
    "quality",
    "compounds",
    "trends",
    "series",
    "relations",
    "models",
    "revisions",
    "streams",
)


def all_jobs() -> Jobs:
    """Return all public functions defined in the job modules, keyed by name."""
    modules = [importlib.import_module(f"furrow.jobs.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "furrow", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--save-format", choices=["parquet", "csv"], default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is False:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation == int | None:
        parser.add_argument(flag, type=int)
    elif default is None:
        parser.add_argument(
            flag, nargs=None if parameter.annotation == str | None else "+"
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job and print or save its result. `jobs` defaults to the farm panel jobs."""
    parser = _build_parser(jobs or all_jobs())
    options = vars(parser.parse_args(argv))
    job, save_path, save_format, num_rows = map(
        options.pop, ["job", "save", "save_format", "show"]
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    spark = build_session()
    if not filesystem.exists(spark, options["data_dir"]):
        parser.error(f"there is no folder {options['data_dir']}")
    tune_shuffle_partitions(spark, options["data_dir"])
    try:
        result_df = job(spark, **options)
    except (FileNotFoundError, MissingColumns) as exc:
        parser.error(str(exc))
    if save_path:
        result_df.write.save(save_path, save_format, header=True, escape='"')
    else:
        result_df.show(num_rows, truncate=False)
