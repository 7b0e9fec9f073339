"""Run a wardlake job. Exits with status 0 only on success."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.cli import (
    backups,
    costs,
    facts,
    loading,
    privacy,
    reports,
    streams,
    training,
)
from wardlake.functions import clock
from wardlake.session import build_session
from wardlake.sources.schemas import ENTITIES, Entity

logger = logging.getLogger("wardlake")

_COMMAND_GROUPS = (reports, loading, facts, privacy, backups, costs, training, streams)
COMMANDS = [command for group in _COMMAND_GROUPS for command in group.COMMANDS]

# Limits console output only. Every command can write its full result to storage.
MAX_DISPLAY_ROWS = 100


def _entity(name: str) -> Entity:
    for entity in ENTITIES:
        if entity.name == name:
            return entity
    raise argparse.ArgumentTypeError(
        f"choose from {', '.join(e.name for e in ENTITIES)}"
    )


_CONVERTERS = {
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    Entity: _entity,
}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        convert = _CONVERTERS.get(parameter.annotation, str)
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.name == "as_of":
            parser.add_argument(
                flag, type=convert, default=clock.utc_now(), help="default: UTC now"
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=convert, required=True)
        else:
            parser.add_argument(
                flag,
                type=convert,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function, using docstrings as help text."""
    parser = argparse.ArgumentParser(prog="wardlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command, display any resulting DataFrames and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        results = command(SparkSession.getActiveSession() or build_session(), **options)
        for df in [results] if isinstance(results, DataFrame) else results or []:
            df.show(MAX_DISPLAY_ROWS, truncate=False)
    except Exception:
        logger.exception("%s failed", command.__name__)
        return 1
    return 0
