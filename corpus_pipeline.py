"""Pipeline that converts raw documents into token ids for language model training.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and all
but the last preserve the input columns, including any extras. Each stage operates on whole
documents, tolerates duplicate rows and nulls in any column, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.decontamination import drop_contaminated_documents
from emberline.llm.language import filter_known_languages, fit_prototypes
from emberline.llm.pieces import encode_documents, load_model
from emberline.llm.pii import redact_personal_data
from emberline.llm.queries import PIECE_MODEL
from emberline.llm.simhash import drop_near_duplicates
from emberline.llm.tables import read_corpus, tokenizer_file
from emberline.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_known_languages(docs, fit_prototypes(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated_documents(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII. No rows are dropped, and rows without PII are unchanged."""
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and decode them as a round-trip check."""
    return encode_documents(docs, load_model(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
