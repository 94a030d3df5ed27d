"""Shared CLI options, the context that resolves them, and the command registry."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.draws import DEFAULT_SEED
from emberline.plans.credit.scorers import Scorer, remote_scorer, score_by_formula
from emberline.plans.models.default_risk import (
    load_default_model,
    model_scorer_with_fallback,
)
from emberline.sources.database import Database
from emberline.sources.inputs import read_input, stream_input
from emberline.sources.lake import Lake
from emberline.sources.service import HttpTransport, ScoringClient

ArgumentAdder = Callable[[ArgumentParser], object]


def option(*names: str, **kwargs: object) -> ArgumentAdder:
    """Return a function that adds one command-specific argument to a parser."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def data(parser: ArgumentParser) -> None:
    """Add the option for the input table directory."""
    parser.add_argument(
        "--data", required=True, help="folder of input tables, as <name>.parquet"
    )


def lake(parser: ArgumentParser) -> None:
    """Add the options for the lake location, seed data, run timestamp and run id."""
    parser.add_argument(
        "--lake", required=True, help="folder in which the jobs keep their tables"
    )
    parser.add_argument(
        "--origin", help="folder with the rows that new lake tables start with"
    )
    parser.add_argument(
        "--run-at", type=datetime.fromisoformat, help="UTC time; default: now"
    )
    parser.add_argument(
        "--run-id", help="the same for a run and its retries; default: its time"
    )


def dates(parser: ArgumentParser) -> None:
    """Add the options that select the logical dates to process."""
    parser.add_argument(
        "--date", type=date.fromisoformat, help="logical date; default: all"
    )
    parser.add_argument(
        "--through", type=date.fromisoformat, help="last date of a range"
    )


def on_empty(parser: ArgumentParser) -> None:
    """Add the option that controls whether an empty load is an error."""
    parser.add_argument(
        "--on-empty",
        choices=["pass", "error"],
        default="pass",
        help="if there is nothing to load",
    )


def scorer(parser: ArgumentParser) -> None:
    """Add the options that configure the scorer: the formula, a saved model or a service."""
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the formula"
    )
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--model", help="saved model, used wherever both amounts are positive"
    )
    group.add_argument(
        "--service-url", help="ask this service instead of using the formula"
    )
    parser.add_argument(
        "--timeout", type=float, default=30.0, help="seconds per request"
    )
    parser.add_argument(
        "--retries", type=int, default=1, help="further attempts per request"
    )


def database(parser: ArgumentParser, required: bool = True) -> None:
    """Add the JDBC connection options."""
    parser.add_argument(
        "--jdbc-url", required=required, help="a jdbc:mysql: or jdbc:derby: URL"
    )
    parser.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user, password etc."
    )
    parser.add_argument(
        "--max-connections", type=int, default=8, help="open at the same time"
    )


def target(parser: ArgumentParser) -> None:
    """Add optional JDBC arguments for writing readings to a database instead of the lake."""
    database(parser, required=False)


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    args: Namespace

    @cached_property
    def lake(self) -> Lake:
        """The lake configured by the arguments."""
        base_lake = Lake(
            self.spark, self.args.lake, origin=self.args.origin, run_id=self.args.run_id
        )
        return (
            replace(base_lake, run_at=self.args.run_at)
            if self.args.run_at
            else base_lake
        )

    @property
    def days(self) -> list[date] | None:
        """The logical dates to process, or `None` for all."""
        start = self.args.date
        end = self.args.through or self.args.date
        if start is None and end is None:
            return None
        if start is None or end < start:
            raise ValueError("--through needs a --date that is not after it")
        return [
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        ]

    @property
    def scorer(self) -> Scorer:
        """The scorer configured by the arguments."""
        formula_scorer = partial(score_by_formula, seed=self.args.seed)
        if self.args.model:
            return model_scorer_with_fallback(
                load_default_model(self.spark, self.args.model), formula_scorer
            )
        if not self.args.service_url:
            return formula_scorer
        transport = HttpTransport(self.args.service_url, self.args.timeout)
        return remote_scorer(ScoringClient(transport, self.args.retries))

    @property
    def database(self) -> Database | None:
        """The configured database, if any. Credentials come from a file, not the command line."""
        if not self.args.jdbc_url:
            return None
        properties_path = self.args.jdbc_properties
        properties = json.loads(properties_path.read_text()) if properties_path else {}
        return Database(
            self.spark, self.args.jdbc_url, properties, self.args.max_connections
        )

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.args.data, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_input(self.spark, self.args.data, name)


CommandHandler = Callable[[Run], None]


class CommandRegistry:
    """Decorator that registers a function as a command, using its name and docstring in the CLI."""

    def __init__(self) -> None:
        self._jobs: dict[CommandHandler, tuple[ArgumentAdder, ...]] = {}

    def __call__(
        self, *options: ArgumentAdder
    ) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self._jobs[handler] = options
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered command."""
        for handler, options in self._jobs.items():
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(job=handler)
            for add_arguments in options:
                add_arguments(parser)
