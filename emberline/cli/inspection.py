"""Commands for viewing and exporting results, and for lake maintenance."""

import inspect
import json
import pkgutil
from argparse import Action, ArgumentParser
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from emberline import plans, streaming
from emberline.cli.options import CommandRegistry, Run, data, dates, lake, option
from emberline.plans.inventory import list_datasets, open_dataset
from emberline.sources.dated import DatedStore

command = CommandRegistry()

output = option("--output", help="new Parquet folder for all rows; default: show a few")
table = option("table", help="a name that list-tables prints, such as customers")


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the library's public functions that take `(spark, data_dir)`, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for _, module, _ in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module), inspect.isfunction
            ):
                is_public_definition = (
                    func.__module__ == module and not name.startswith("_")
                )
                if is_public_definition and inspect.getfullargspec(func).args[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = func
    return dict(sorted(queries.items()))


class _ListQueries(Action):
    """Print the available queries and, like `--help`, exit before a Spark session starts."""

    def __call__(self, parser: ArgumentParser, *_: object) -> None:
        for name, func in find_queries().items():
            print(f"{name}: {inspect.getdoc(func).splitlines()[0]}")
        parser.exit()


@command(
    option("name", choices=find_queries(), metavar="NAME"),
    option(
        "--list",
        action=_ListQueries,
        nargs=0,
        help="list the queries and what each returns",
    ),
    data,
    output,
)
def query(ctx: Run) -> None:
    """Run a read-only query over a directory of input tables."""
    _write_or_show(
        find_queries()[ctx.args.name](ctx.spark, ctx.args.data), ctx.args.output
    )


@command(lake)
def list_tables(ctx: Run) -> None:
    """List a lake's datasets as JSON lines, with the folders that a retention job can delete."""
    for name in list_datasets(ctx.lake):
        dataset = open_dataset(ctx.lake, name)
        entry = {
            "name": name,
            "kind": dataset.kind,
            "version": dataset.version(),
            "superseded": dataset.superseded_folders(),
        }
        print(json.dumps(entry))


@command(table, lake, dates, output)
def show(ctx: Run) -> None:
    """Show or export the current rows of a table, quarantine, report or date-partitioned store."""
    dataset = open_dataset(ctx.lake, ctx.args.table)
    if ctx.days and not isinstance(dataset, DatedStore):
        raise ValueError(f"{ctx.args.table} is not filed by date")
    _write_or_show(
        dataset.read(ctx.days) if ctx.days else dataset.read(), ctx.args.output
    )


@command(table, lake)
def compact(ctx: Run) -> None:
    """Compact the small files left by appends. Not safe to run with concurrent writers."""
    open_dataset(ctx.lake, ctx.args.table).compact()


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(truncate=40)
