"""CLI that exposes each query, job and stream as a subcommand, with its keyword-only arguments as options."""

from __future__ import annotations

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from chronopanel.jobs import (
    backtests,
    effects,
    exports,
    forecasts,
    ingest,
    outlooks,
    raw_readings,
    reports,
    sequence_model,
    stores,
    table_profiles,
)
from chronopanel.plans import (
    diagnostics,
    evaluation,
    features,
    modelling,
    preparation,
    profiling,
    readings,
)
from chronopanel.session import build_session
from chronopanel.sources.storage import write_table
from chronopanel.streaming import forecasts as forecast_streams
from chronopanel.streaming import readings as reading_streams

_QUERY_MODULES = (
    readings,
    preparation,
    features,
    profiling,
    diagnostics,
    evaluation,
    modelling,
)
_JOB_MODULES = (ingest, exports, stores, table_profiles, reports, raw_readings)
_MODEL_JOB_MODULES = (forecasts, outlooks, effects, backtests, sequence_model)
_STREAM_MODULES = (reading_streams, forecast_streams)

Commands = Mapping[str, Callable[..., DataFrame]]


def discover_commands(*modules: types.ModuleType) -> Commands:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


COMMANDS = discover_commands(
    *_QUERY_MODULES, *_JOB_MODULES, *_MODEL_JOB_MODULES, *_STREAM_MODULES
)


def _argparse_kwargs(annotation: type) -> dict:
    """Return the `add_argument` kwargs for a type annotation: `X` or `tuple[X, ...]`, optionally with `| None`."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    element_type, *_ = typing.get_args(annotation) or [annotation]
    kwargs = {"type": date.fromisoformat if element_type is date else element_type}
    return (
        {**kwargs, "nargs": "*"} if typing.get_origin(annotation) is tuple else kwargs
    )


def build_parser(commands: Commands) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `commands`."""
    parser = argparse.ArgumentParser(
        prog="chronopanel", description="Run a query or job and store its result."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, source_param, *other_params = inspect.signature(
            function, eval_str=True
        ).parameters.values()
        subparser.add_argument(
            "source", metavar=source_param.name, help="the folder to read"
        )
        subparser.add_argument("output_dir", help="the folder under which to write")
        for parameter in other_params:
            if parameter.kind is parameter.KEYWORD_ONLY:
                kwargs = {"default": parameter.default, "help": "default: %(default)s"}
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, **kwargs, **_argparse_kwargs(parameter.annotation)
                )
    return parser


def main(argv: Sequence[str] | None = None, commands: Commands = COMMANDS) -> None:
    """Run one command, write its result to `output_dir/results/<command>`, and show the first rows."""
    options = vars(build_parser(commands).parse_args(argv))
    name = options.pop("command")
    source = options.pop("source")
    output_dir = options.pop("output_dir")
    options = {
        option: tuple(value) if isinstance(value, list) else value
        for option, value in options.items()
    }
    if "output_dir" in inspect.signature(commands[name]).parameters:
        options["output_dir"] = output_dir
    write_table(
        commands[name](build_session(), source, **options),
        f"{output_dir}/results/{name}",
    ).show()
