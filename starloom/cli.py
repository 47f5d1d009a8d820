"""CLI entry point: ``python -m starloom COMMAND`` runs a job, ``... query NAME`` runs a query."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from starloom import commands
from starloom.analytics import queries as analytics
from starloom.audits import queries as audits
from starloom.learning import queries as learning
from starloom.marts import queries as marts
from starloom.plans import queries as plans
from starloom.session import build_session
from starloom.sources import queries as sources
from starloom.warehouse import queries as warehouse

QUERY_MODULES = (sources, warehouse, marts, plans, audits, analytics, learning)

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A DataFrame result is written to ``--output`` if set, or else previewed."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("run")
    output_path = options.pop("output", None)
    logging.basicConfig()
    logging.getLogger("starloom").setLevel(logging.INFO)
    result = command(build_session(f"starloom {command.__name__}"), **options)
    if not isinstance(result, DataFrame):
        print(*result or (), sep="\n")
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand per public function of ``commands`` and the query modules."""
    parser = ArgumentParser(
        prog="starloom", description="The marketplace's warehouse and reports."
    )
    job_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in _get_public_functions(commands):
        _add_command(job_subparsers, job.__name__.replace("_", "-"), job)
    query_parser = job_subparsers.add_parser(
        "query", help="Run a report, an audit, a model or a trial of a job."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for module in QUERY_MODULES:
        for function in _get_public_functions(module):
            _add_command(query_subparsers, function.__name__, function)
    return parser


def _get_public_functions(module: ModuleType) -> list[Callable]:
    return [
        value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    ]


def _add_command(subparsers, name: str, function: Callable) -> None:
    docstring = inspect.getdoc(function)
    signature = inspect.signature(function)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(run=function)
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_build_argument_kwargs(parameter)
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a new folder to write all rows to, as Parquet"
        )


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {"type": _CONVERTERS.get(arg_type, arg_type)}
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}
