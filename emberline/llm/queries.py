"""Queries that run each corpus operator on its full table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from emberline.llm.credentials import STRONG_KINDS, find_secrets
from emberline.llm.decontamination import find_leaks
from emberline.llm.language import identify_languages, fit_prototypes
from emberline.llm.main_text import extract_main_text
from emberline.llm.pieces import encode_documents, load_model
from emberline.llm.pii import PII_KINDS, find_personal_data
from emberline.llm.quality import judge_quality
from emberline.llm.simhash import cluster_near_duplicates
from emberline.llm.spans import format_spans
from emberline.llm.tables import read_corpus, tokenizer_file
from emberline.llm.text import alias_columns
from emberline.llm.token_counts import count_tokens, load_tokenizer

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length and the counts of removed characters."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    removed_count_cols = ["n_boilerplate_chars", "n_furniture_chars"]
    return texts.select("page_id", "url", "text", length, *removed_count_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's thresholds."""
    docs = read_corpus(spark, data_dir, "documents")
    return judge_quality(docs, read_corpus(spark, data_dir, "labels"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    docs = read_corpus(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    return _span_report(
        find_personal_data(read_corpus(spark, data_dir, "documents")), PII_KINDS
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the strong matches."""
    return _span_report(
        find_secrets(read_corpus(spark, data_dir, "documents")), STRONG_KINDS
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(docs, load_tokenizer(tokenizer_file(BYTE_TOKENIZER)))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    docs = read_corpus(spark, data_dir, "documents")
    return encode_documents(docs, load_model(tokenizer_file(PIECE_MODEL)))


def _span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    df = detections.withColumn(
        "base", F.filter("spans", lambda span: ~span["inferred"])
    )
    span_cols = alias_columns(
        base_sha256=sha2(format_spans(col("base")), 256),
        spans=format_spans(col("spans")),
    )
    return df.select("doc_id", *map(count_spans, kinds), *span_cols)
