"""Run a job from the command line: ``python -m blotter JOB INPUT [OUTPUT] [--set NAME=VALUE ...]``."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blotter.catalog import jobs
from blotter.session import open_session, suitable_defaults
from blotter.sources.tables import write_table


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser(known: dict) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(known.items())
    )
    parser = argparse.ArgumentParser(
        prog="blotter",
        description="Run one job on Spark, and show or store its result.",
        epilog="jobs:\n" + "\n".join(summaries).replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", help="one of the jobs listed below; given alone, it is described"
    )
    parser.add_argument(
        "input",
        nargs="?",
        help="a data folder or, for jobs on exports, a CSV file, folder or pattern",
    )
    parser.add_argument(
        "output",
        nargs="?",
        help="the folder to store results in; without it they are only shown",
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, known: dict[str, Callable] | None = None
) -> None:
    """Run one of the ``known`` jobs. Unless the job writes its own output, save its result to ``OUTPUT/<job>``."""
    known = known or jobs()
    parser = _build_parser(known)
    args = parser.parse_args(argv)
    if args.job not in known:
        parser.error(f"there is no job {args.job!r}; --help lists them")

    job = known[args.job]
    if args.input is None:
        defaults = (
            f"--set {name}={value!r}"
            for name, value in (job.__kwdefaults__ or {}).items()
        )
        print(inspect.getdoc(job), *defaults, sep="\n")
        return
    try:
        options = _validate_options(job, dict(args.set))
    except LookupError as error:
        parser.error(str(error))

    spark = open_session(f"blotter {args.job}")
    with suitable_defaults(spark):
        try:
            result_df = _run(spark, job, args.input, args.output, options)
        except (AnalysisException, FileNotFoundError) as error:
            parser.exit(1, f"blotter: {error}\n")
        if args.show:
            result_df.show(args.show, truncate=40)


def _validate_options(job: Callable, options: dict[str, object]) -> dict[str, object]:
    """Validate ``options`` against the job's keyword arguments, wrapping scalars where a tuple is expected."""
    defaults = job.__kwdefaults__ or {}
    if unknown := ", ".join(sorted(set(options) - set(defaults))):
        raise LookupError(
            f"{job.__name__} has no option {unknown}; it takes: {', '.join(defaults) or 'none'}"
        )
    return {
        name: (
            (value,)
            if isinstance(defaults[name], tuple) and not isinstance(value, tuple | list)
            else value
        )
        for name, value in options.items()
    }


def _run(
    spark: SparkSession, job: Callable, source: str, output: str | None, options: dict
) -> DataFrame:
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, output, **options)
    result_df = job(spark, source, **options)
    return write_table(result_df, f"{output}/{job.__name__}") if output else result_df
