"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

import argparse
import logging
from collections.abc import Sequence

from tapewright.cli import batch, reports, streams
from tapewright.session import build_session

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *reports.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapewright", description="Market-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(command=command)
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapewright").setLevel(logging.INFO)
    spark = build_session() if options.command.needs_spark else None
    return options.command.run(spark, options) or 0
