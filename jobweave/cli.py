"""Command-line interface: `python -m jobweave <job> <data_dir> [options]`.

A job is any public function in `plans` or `streaming` whose first parameters are `spark, data_dir`. All parameters
after `spark` are exposed as command-line arguments.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from jobweave import plans, streaming
from jobweave.session import build_session
from jobweave.sources.scratch import materialize

Job = Callable[..., DataFrame]

MAX_DISPLAY_ROWS = 20


def jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and [
                    *inspect.signature(function).parameters
                ][:2] == ["spark", "data_dir"]:
                    jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show its first rows. Return exit code 1 for an audit with any row where `passed` is false."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    spark = build_session()
    result_df = job(spark, **options)
    is_audit = "passed" in result_df.columns
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = spark.read.parquet(output_dir)
    elif is_audit:
        result_df = materialize(result_df)
    result_df.show(MAX_DISPLAY_ROWS)
    if not is_audit:
        return 0
    check_count, failure_count = result_df.selectExpr(
        "count(*)", "count_if(NOT passed)"
    ).first()
    print(
        f"FAILED: {failure_count} of {check_count} checks"
        if failure_count
        else f"PASSED: {check_count} checks"
    )
    return 1 if failure_count else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobweave", description="Standardize, match and measure job adverts."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in [*inspect.signature(job).parameters.values()][1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    else:
        converter = {int: int, float: float, datetime: _instant}.get(
            parameter.annotation, str
        )
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option,
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
