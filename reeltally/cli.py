"""Command-line interface: ``reeltally JOB INPUT_DIR [OUTPUT_DIR] [options]``.

Each job's options are generated from its function signature, which keeps the two in sync.
"""

import argparse
import dataclasses
import inspect
import types
import typing
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from reeltally.jobs import JOBS, Job
from reeltally.session import build_session
from reeltally.sources import inventory
from reeltally.sources.outputs import Output

DESCRIPTION = "Movie analytics on Spark."
# These jobs print their own preview.
JOBS_WITH_OWN_PREVIEW = ("faces_by_color",)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    summary: str = DESCRIPTION,
) -> None:
    args = build_parser(jobs, summary).parse_args(argv)
    spark = build_session(f"reeltally {args.job}")
    try:
        run_job(spark, args, jobs)
    finally:
        spark.stop()


def run_job(
    spark: SparkSession, args: argparse.Namespace, jobs: Mapping[str, Job] = JOBS
) -> None:
    """Run the selected job and publish its result, or show a preview if no output directory is given."""
    if args.job not in jobs:
        _inspect_output(Output(spark, args.output_dir), args)
        return
    job = jobs[args.job]
    options = {
        parameter.name: _get_argument_value(parameter, args)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(spark, args.input_dir, **options)
    if args.output_dir:
        if "output_dir" not in options:
            Output(spark, args.output_dir).publish_table(args.job, result_df)
        print(f"Published in {args.output_dir}")
    elif args.job not in JOBS_WITH_OWN_PREVIEW:
        result_df.show(truncate=False)


def build_parser(
    jobs: Mapping[str, Job] = JOBS, summary: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", description=summary)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument(
            "input_dir", help="Parquet tables, CSV files, or the output of another job"
        )
        job_parser.add_argument(
            "output_dir", nargs="?", help="where to publish; without it, show a preview"
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(
                        job_parser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            elif parameter.name != "output_dir":
                _add_option(
                    job_parser, parameter.name, parameter.annotation, parameter.default
                )

    current_parser = subparsers.add_parser(
        "current", help="Print where a table of an output folder now lies."
    )
    current_parser.add_argument("output_dir")
    current_parser.add_argument("table")
    current_parser.add_argument(
        "--view", help="also point this view of the catalog at it"
    )
    superseded_parser = subparsers.add_parser(
        "superseded", help="Print the versions of an output folder that nothing needs."
    )
    superseded_parser.add_argument("output_dir")
    return parser


def _inspect_output(output: Output, args: argparse.Namespace) -> None:
    if args.job == "superseded":
        paths = inventory.superseded(output)
    else:
        paths = inventory.get_current_paths(output, args.table)
        if args.view:
            inventory.create_or_replace_view(output, args.table, args.view)
    for path in paths:
        print(path)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``input_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    if option_type is bool:
        kwargs = {"action": "store_true"}
    elif typing.get_origin(option_type) is Sequence:
        kwargs = {"type": typing.get_args(option_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": option_type}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)r",
        **kwargs,
    )


def _get_argument_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if dataclasses.is_dataclass(parameter.annotation):
        fields = dataclasses.fields(parameter.annotation)
        return parameter.annotation(
            **{field.name: getattr(args, field.name) for field in fields}
        )
    return getattr(args, parameter.name)
