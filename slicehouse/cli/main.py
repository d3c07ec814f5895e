"""Parse command-line arguments, start Spark and run the selected command."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from slicehouse.cli.commands import COMMANDS
from slicehouse.cli.options import OPTIONS
from slicehouse.functions.dates import utc_now
from slicehouse.scratch import scratch_scope
from slicehouse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per parameter."""
    parser = argparse.ArgumentParser(
        "slicehouse", description="Load a retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=help_text
        )
        subparser.description = help_text
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so any failure exits with a non-zero status."""
    kwargs = vars(build_parser().parse_args(argv))
    command = kwargs.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slicehouse").setLevel(logging.INFO)

    location_options = [
        name
        for name, value in kwargs.items()
        if OPTIONS[name].open and value is not None
    ]
    if not location_options:
        command(**kwargs)
        return
    spark = build_session(f"slicehouse {_to_kebab_case(command.__name__)}")
    with scratch_scope(spark):
        command(
            **kwargs
            | {
                name: OPTIONS[name].open(spark, kwargs[name])
                for name in location_options
            }
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{_to_kebab_case(parameter.name)}"
    option = OPTIONS[parameter.name]
    default = utc_now() if parameter.name == "run_time" else parameter.default
    if default is False:
        parser.add_argument(flag, action="store_true", help=option.help)
    elif default is parameter.empty:
        parser.add_argument(flag, type=option.parse, required=True, help=option.help)
    else:
        parser.add_argument(flag, type=option.parse, default=default, help=option.help)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
