"""Run one job from the command line: ``python -m revtide JOB --source FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from enum import Enum
from typing import Any, get_args, get_origin

from revtide.jobs import Job, discover_jobs
from revtide.plans.freshness import FreshnessLimits
from revtide.plans.verdicts import is_failure, get_overall_status
from revtide.session import get_spark_session

# Jobs whose exit code tells a scheduler whether to run downstream tasks.
QUALITY_GATE_JOBS = ("quality_report", "source_freshness", "tested_build")

ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    FreshnessLimits: FreshnessLimits.parse,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return the exit code: 1 if a quality gate fails, otherwise 0."""
    jobs = discover_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    job_name = args.pop("job")
    output_path = args.pop("output")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("revtide").setLevel(logging.INFO)

    result_df = jobs[job_name](get_spark_session(), **args)
    if job_name in QUALITY_GATE_JOBS:
        result_df.persist()
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
    if job_name not in QUALITY_GATE_JOBS:
        return 0
    status = get_overall_status(result_df)
    print(f"overall status: {status}")
    return int(is_failure(status))


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="revtide", description="Recurring-revenue jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _, source_param, *job_params = inspect.signature(job).parameters.values()
        nargs = None if source_param.annotation is str else "+"
        command.add_argument(
            "--source", required=True, nargs=nargs, help="where the tables lie"
        )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=100, help="rows to print without --output"
        )
        for param in job_params:
            command.add_argument(
                f"--{param.name.replace('_', '-')}", **_get_argument_options(param)
            )
    return parser


def _get_argument_options(param: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` options for a job's keyword parameter."""
    if param.name == "target":
        return {"required": True, "help": "folder of the job's stored tables"}
    arg_type = (*get_args(param.annotation), param.annotation)[0]
    options = {
        "type": ARGUMENT_PARSERS.get(arg_type, arg_type),
        "default": param.default,
    }
    if get_origin(param.annotation) is Sequence:
        return {**options, "nargs": "+"}
    choices = list(arg_type) if issubclass(arg_type, Enum) else None
    return {**options, "choices": choices, "help": "default: %(default)s"}
