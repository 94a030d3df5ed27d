"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.llm.tables import SCHEMAS
from tests.support.tables import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "Two words",
    "?! 12",
    "오븐 🔥 ÀÉ\u00a0x\u2028y\x00z\ufeff",
]
EDGE_CASE_TEXTS += ["the same text twice over"] * 2

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key spans verdict score identity fingerprint root stays count leaks redacted words "
    "n_words kept stratum hash item page host at n_tokens added piece_ids _hot _rows"
).split()


def make_random_text(seed: object, num_words: int) -> str:
    """Generate `num_words` random words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "sto",
        "ul",
        "ve",
        "wy",
        "zan",
        "por",
        "qui",
        "thu",
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Return (id, text) rows plus edge-case texts, a duplicate row, a reused id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, "another text under a used id"), (None, rows[0][1])]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame, padding missing trailing columns with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return make_dataframe(spark, padded_rows, SCHEMAS["documents"]).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in INTERNAL_COLUMN_NAMES})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))
