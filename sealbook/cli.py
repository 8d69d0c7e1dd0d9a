"""Command-line interface: `python -m sealbook JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from sealbook.jobs import all_jobs
from sealbook.session import build_session

Jobs = Mapping[str, Callable]


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each optional job parameter as a CLI option of the same name."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is parameter.empty:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(flag, type=arg_type, default=parameter.default)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all registered jobs."""
    parser = argparse.ArgumentParser(prog="sealbook", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--output", help="a new folder for the result; else rows are shown"
        )
        _add_job_arguments(command, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the requested job and write its result to Parquet or print it."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sealbook").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=24)
