"""Command-line interface. Each public function in a command module becomes a subcommand, with parameters as options."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from lakeweir.cli import documents, lake, replication, views
from lakeweir.plans import get_named_queries, get_public_functions
from lakeweir.session import build_session
from lakeweir.streaming.runner import Schedule

# Parameters of other types, such as models, can only be set through the Python API.
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
}

# A streaming command's `schedule` parameter expands into one option per Schedule parameter.
_SCHEDULE_PARAMETERS = inspect.signature(Schedule).parameters


def main(argv: Sequence[str] | None = None) -> None:
    run(build_parser(), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    local_cores = options.pop("local")
    output_path = options.pop("output", None)
    if "checkpoint" in options:
        options["schedule"] = Schedule(
            **{name: options.pop(name) for name in _SCHEDULE_PARAMETERS}
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lakeweir").setLevel(logging.INFO)
    result = command(
        build_session(f"lakeweir {command.__name__}", local_cores), **options
    )
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(truncate=80)


def create_command_parser(
    program: str, description: str, *modules: types.ModuleType
) -> tuple[argparse.ArgumentParser, Callable]:
    """Return a parser with the modules' public functions as subcommands, and a callable for adding more."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine rather than under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(*modules).items():
        _add_command(subparsers.add_parser, name.replace("_", "-"), command)
    return parser, subparsers.add_parser


def build_parser() -> argparse.ArgumentParser:
    description = "Change-data capture and document retrieval."
    parser, add_parser = create_command_parser(
        "lakeweir", description, replication, views, lake, documents
    )
    query_parser = add_parser(
        "query", help="Run a ready-made query over a folder of datasets."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, command in get_named_queries().items():
        _add_command(query_subparsers.add_parser, name, command)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, command: Callable
) -> None:
    description = inspect.getdoc(command)
    signature = inspect.signature(command)
    parser = add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    parser.set_defaults(command=command)
    _session, *parameters = signature.parameters.values()
    for parameter in parameters:
        for option in (
            _SCHEDULE_PARAMETERS.values()
            if parameter.annotation is Schedule
            else [parameter]
        ):
            _add_option(parser, option)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder rather than show its top",
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    is_list = typing.get_origin(param_type) is Sequence
    is_required = parameter.default is parameter.empty
    if is_list or isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _CONVERTERS:
        parser.add_argument(
            flag,
            type=_CONVERTERS[param_type],
            nargs="+" if is_list else None,
            required=is_required,
            default=parameter.default,
            help=(
                None
                if is_required or parameter.default is None
                else "default: %(default)s"
            ),
        )
