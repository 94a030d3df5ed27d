"""Command-line interface with one subcommand per job, so that any scheduler can run them."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from emberline.cli import credit, inspection, sensors, streams
from emberline.cli.options import Run
from emberline.session import build_session
from emberline.sources.scratch import scratch_scope


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="emberline", description="Oven sensor ETL and credit scoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (sensors, credit, streams, inspection):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.job(Run(spark, args))
