"""Command-line interface: ``python -m tripweave JOB FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from tripweave.plans.catalog import discover_jobs
from tripweave.session import build_session


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    _, folder_param, *option_params = inspect.signature(job).parameters.values()
    subparser.add_argument(folder_param.name, help="the folder of input tables")
    for param in option_params:
        flag = "--" + param.name.replace("_", "-")
        if isinstance(param.default, bool):
            subparser.add_argument(flag, action="store_true")
        elif param.default is None:
            # Require output_dir, since the job's output would otherwise be deleted when the command exits.
            subparser.add_argument(
                flag,
                type=get_args(param.annotation)[0],
                required=param.name == "output_dir",
            )
        else:
            subparser.add_argument(
                flag,
                type=type(param.default),
                default=param.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter.

    ``offered`` maps subcommand names to jobs and defaults to the transport feed jobs.
    """
    parser = argparse.ArgumentParser(
        prog="tripweave", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job, then save its result as Parquet or show the first rows."""
    options = vars(build_parser(offered).parse_args(argv))
    job = (offered or discover_jobs())[options.pop("job")]
    save_path = options.pop("save")
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)
