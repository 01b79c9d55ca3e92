"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import ridetime
from ridetime.cli.commands import COMMANDS
from ridetime.cli.options import add_options
from ridetime.config import SESSION_SETTINGS
from ridetime.sources.tables import ensure_database


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Master, memory, etc. come from ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ridetime").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"ridetime {args.command}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    for name, location in args.attach:
        ensure_database(spark, name, location)
    COMMANDS[args.command].run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridetime", description=ridetime.__doc__)
    add_options(parser, ["--attach"])
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        add_options(
            subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            ),
            options,
        )
    return parser
