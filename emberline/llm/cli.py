"""Command-line interface for the corpus operators: `python -m emberline.llm`."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from emberline.llm import queries
from emberline.llm.fixity import audit_replicas
from emberline.llm.tables import read_corpus
from emberline.llm.warc import read_warc, write_warc
from emberline.session import build_session
from emberline.sources.scratch import scratch_scope

QUERIES = {
    "extract-text": queries.page_texts,
    "identify-languages": queries.document_languages,
    "judge-quality": queries.document_quality,
    "find-near-duplicates": queries.document_near_duplicates,
    "find-leaks": queries.benchmark_leaks,
    "find-personal-data": queries.document_personal_data,
    "find-secrets": queries.document_secrets,
    "count-tokens": queries.document_token_counts,
    "encode": queries.document_pieces,
}


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    return QUERIES[args.command](spark, args.data)


def _archive_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all pages as WARC files and return their index."""
    return write_warc(
        read_corpus(spark, args.data, "pages"), args.folder, args.captured_at
    )


def _index_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Index known-good WARC files so that their replicas can be audited."""
    return read_warc(spark, args.folder).drop("payload")


def _audit_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each damaged record in an archive's replicas and where an intact copy exists."""
    return audit_replicas(
        spark.read.parquet(args.index), {path: path for path in args.replicas}
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="emberline.llm", description="Preparing training corpora."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")

    def add_command(
        name: str, job: Callable, help_source: Callable | None = None
    ) -> ArgumentParser:
        summary = inspect.getdoc(help_source or job)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        command.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        return command

    archive = add_command("archive", _archive_pages)
    index = add_command("index", _index_archive)
    audit = add_command("audit", _audit_archive)
    for command in (
        archive,
        *(add_command(name, _run_query, query) for name, query in QUERIES.items()),
    ):
        command.add_argument(
            "--data", required=True, help="folder of tables, as <name>.parquet"
        )
    for command in (archive, index):
        command.add_argument("folder", help="folder of the .warc.gz files")
    archive.add_argument(
        "--captured-at", type=datetime.fromisoformat, required=True, help="in UTC"
    )
    audit.add_argument(
        "replicas", nargs="+", help="folders that should each hold the archive"
    )
    audit.add_argument("--index", required=True, help="the output of archive or index")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and write its result as Parquet."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.job(spark, args).write.parquet(args.output)
