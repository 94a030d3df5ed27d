"""Load applicants into the customer table by batch insert, upsert or full reload."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit, when

from emberline.functions.logic import is_false_or_null
from emberline.functions.times import time_literal
from emberline.operators.admission import find_rejected_batches
from emberline.operators.guards import OnEmpty, guard_non_empty
from emberline.operators.keyed import latest_per_key
from emberline.operators.loading import insert_unique, truncate_reload, upsert_rows
from emberline.operators.lookup import lookup, lookup_unique, mark_matches
from emberline.plans.credit.applications import (
    accept_applications,
    validate_applications,
)
from emberline.plans.credit.backfill import backfill_scores
from emberline.plans.credit.scorers import Scorer, score_by_formula, score_customers
from emberline.schemas import SCORE, SCORE_REQUEST
from emberline.sources.inputs import read_input
from emberline.sources.lake import DEMO_RUN_AT, Lake, tidy
from emberline.sources.scratch import materialize


def find_key_conflicts(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Count null, duplicate, existing and shared keys, evaluating each batch independently.

    A key is shared across batches if its minimum and maximum batch IDs differ, so counting the
    unshared keys needs only an aggregation and avoids a self-join.
    """
    batch_keys = _aggregate_batch_keys(applications)
    batch_id = col("batch_id")
    unshared_counts = (
        batch_keys.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            when(F.min(batch_id) == F.max(batch_id), F.min(batch_id)).alias("batch_id")
        )
        .groupBy("batch_id")
        .agg(count("*").alias("n_unshared"))
    )
    n_conflicts = col("n_null_keys") + col("n_repeated_keys") + col("n_stored_keys")
    return (
        _count_conflicts_by_batch(batch_keys, customers)
        .join(unshared_counts, "batch_id", "left")
        .select(
            "batch_id",
            "n_rows",
            "n_null_keys",
            "n_repeated_keys",
            "n_stored_keys",
            (col("n_keys") - coalesce("n_unshared", lit(0))).alias("n_shared_keys"),
            (n_conflicts == 0).alias("insertable"),
        )
    )


@tidy
def insert_scored_batches(
    lake: Lake,
    applications: DataFrame,
    scorer: Scorer = score_by_formula,
    on_empty: OnEmpty = "error",
) -> None:
    """Insert keys, scores and grades in batch order, treating each batch as all-or-nothing.

    A batch is rejected if it has an invalid row, a duplicate key, or a key already in the table or
    in an earlier accepted batch. Rejected batches are reported and do not block later ones. If
    there are no rows to score, an error is raised after the report is written; pass
    `on_empty="pass"` when intentionally rerunning a load.
    """
    table = lake.customers()
    batch_keys = _aggregate_batch_keys(applications)
    reason = (
        when(~col("valid"), "invalid_row")
        .when(col("n_repeated_keys") > 0, "repeated_key")
        .when(col("n_stored_keys") > 0, "stored_key")
    )
    conflict_counts = _count_conflicts_by_batch(batch_keys, table.read())
    invalid = materialize(
        conflict_counts.select("batch_id", reason.alias("reason")).dropna()
    )
    candidates = materialize(
        _exclude_rejected_batches(batch_keys, invalid).select("batch_id", "user_id")
    )
    conflicting = find_rejected_batches(candidates, "batch_id", "user_id")
    rejected = materialize(
        invalid.union(conflicting.withColumn("reason", lit("key_of_earlier_batch")))
    )
    lake.report("refused_batches", rejected)

    scored = score_customers(
        _exclude_rejected_batches(batch_keys, rejected).select(*SCORE_REQUEST.names),
        scorer,
    )
    guard_non_empty(scored, on_empty, "the list of new scores")
    insert_unique(table, scored.select("user_id", *SCORE.names), "user_id", lake.run_at)


@tidy
def reload_and_score(
    lake: Lake, applications: DataFrame, scorer: Scorer = score_by_formula
) -> None:
    """Truncate and reload customers with each applicant's latest amounts, then backfill scores."""
    truncate_reload(
        lake.customers(),
        _get_latest_amounts(lake, applications),
        "user_id",
        lake.run_at,
    )
    backfill_scores(lake, scorer)
    # Every row has changed, so compact now to avoid merging the changes on every read.
    lake.customers().compact()


@tidy
def merge_applications(
    lake: Lake, applications: DataFrame, scorer: Scorer = score_by_formula
) -> None:
    """Score and upsert new customers and existing customers whose amounts have changed.

    Customers with unchanged amounts are skipped, so the merge is idempotent.
    """
    table = lake.customers()
    existing = table.read().select(
        "user_id",
        col("income").alias("old_income"),
        col("loan_amt").alias("old_loan"),
        "created_at",
        lit(True).alias("stored"),
    )
    joined = lookup_unique(
        _get_latest_amounts(lake, applications), existing, "user_id", "left"
    )
    is_unchanged = (col("income") == col("old_income")) & (
        col("loan_amt") == col("old_loan")
    )
    changed = joined.filter(is_false_or_null(is_unchanged))
    created_at = when(col("stored").isNull(), time_literal(lake.run_at)).otherwise(
        col("created_at")
    )
    requests = changed.select(*SCORE_REQUEST.names, created_at.alias("created_at"))
    scored = score_customers(requests, scorer)
    upsert_rows(table, scored, "user_id")


def _get_latest_amounts(lake: Lake, applications: DataFrame) -> DataFrame:
    """Materialize the amounts from each applicant's latest valid application."""
    valid = accept_applications(lake, applications).select(
        *SCORE_REQUEST.names, "application_id"
    )
    latest = latest_per_key(valid, ["user_id"], ["application_id"])
    return materialize(latest.drop("application_id"))


def _aggregate_batch_keys(applications: DataFrame) -> DataFrame:
    """Materialize one row per batch and `user_id` with its application count and validity.

    The amounts are only meaningful when the key has exactly one application in the batch.
    """
    validated = validate_applications(
        applications.drop("submitted_at").distinct()
    ).checked
    batch_keys = validated.groupBy("batch_id", "user_id").agg(
        count("*").alias("n_rows"),
        bool_and("valid").alias("valid"),
        F.max("income").alias("income"),
        F.max("loan_amt").alias("loan_amt"),
    )
    return materialize(batch_keys)


def _count_conflicts_by_batch(batch_keys: DataFrame, customers: DataFrame) -> DataFrame:
    flagged = mark_matches(batch_keys, customers.select("user_id"), "stored")
    is_null_key = col("user_id").isNull()
    return flagged.groupBy("batch_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(is_null_key, col("n_rows")).otherwise(0)).alias("n_null_keys"),
        count("user_id").alias("n_keys"),
        count_if(~is_null_key & (col("n_rows") > 1)).alias("n_repeated_keys"),
        count_if("stored").alias("n_stored_keys"),
        bool_and("valid").alias("valid"),
    )


def _exclude_rejected_batches(batch_keys: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows whose batch is not in `rejected`."""
    return lookup(batch_keys, rejected, ["batch_id"], "left").filter(
        col("reason").isNull()
    )


def batch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key conflicts that would prevent each applicant batch from being inserted."""
    applications = read_input(spark, data_dir, "applicants")
    return find_key_conflicts(applications, read_input(spark, data_dir, "customers"))


def credit_score_insert(
    spark: SparkSession, data_dir: str, run_at: datetime = DEMO_RUN_AT
) -> DataFrame:
    """Return the customer table after scoring and inserting the applicant batches."""
    lake = Lake.trial(spark, data_dir, run_at)
    insert_scored_batches(lake, read_input(spark, data_dir, "applicants"))
    return lake.customers().read()


def credit_reload_and_score(
    spark: SparkSession, data_dir: str, run_at: datetime = DEMO_RUN_AT
) -> DataFrame:
    """Return the customer table after a full refresh from the applications."""
    lake = Lake.trial(spark, data_dir, run_at)
    reload_and_score(lake, read_input(spark, data_dir, "applicants"))
    return lake.customers().read()


def upsert_customers(
    spark: SparkSession, data_dir: str, run_at: datetime = DEMO_RUN_AT
) -> DataFrame:
    """Return the customer table after merging the applications into it."""
    lake = Lake.trial(spark, data_dir, run_at)
    merge_applications(lake, read_input(spark, data_dir, "applicants"))
    return lake.customers().read()
