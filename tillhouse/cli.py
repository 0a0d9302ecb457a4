"""Command-line interface. Each job is a subcommand, with its keyword-only parameters exposed as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from tillhouse.catalog import all_jobs
from tillhouse.session import build_session
from tillhouse.sources.files import FileStore


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    spark = build_session(args.master)
    if args.output and FileStore(spark, args.output).exists(""):
        raise SystemExit(f"{args.output} exists already")
    result = args.job(spark, args.folder, **_build_kwargs(args.job, args))
    if args.sql:
        result.createOrReplaceTempView("result")
        result = spark.sql(args.sql)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one of the bank's Spark jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", metavar=list(inspect.signature(job).parameters)[1].upper()
        )
        _add_options(subparser, job)

        common = subparser.add_argument_group("for every job")
        common.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        common.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        common.add_argument(
            "--sql",
            help="give this query's rows instead; it can read `result` and published views",
        )
        common.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
    return parser


def _keyword_only_params(target: Callable) -> Iterator[inspect.Parameter]:
    for param in inspect.signature(target).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            yield param


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each keyword-only parameter of `target`.

    Dataclass parameters, such as the dashboard filters, expand to one option per field.
    """
    for param in _keyword_only_params(target):
        param_type = param.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue

        if param_type is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is Sequence:
            option_kwargs = {"nargs": "+"}
        else:
            option_kwargs = {
                "type": date.fromisoformat if param_type is date else param_type
            }
        is_required = param.default is param.empty
        help_text = (
            None
            if is_required or param.default in (None, ())
            else "default: %(default)s"
        )
        flag = f"--{param.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            required=is_required,
            default=param.default,
            help=help_text,
            **option_kwargs,
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        param_type = param.annotation
        return (
            param_type(**_build_kwargs(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, param.name)
        )

    return {param.name: resolve_value(param) for param in _keyword_only_params(target)}
