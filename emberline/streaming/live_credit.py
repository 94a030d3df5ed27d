"""Streaming jobs for credit applications and scoring results."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from emberline.operators.keyed import latest_per_key
from emberline.operators.loading import find_new_rows
from emberline.operators.lookup import fits_broadcast, lookup
from emberline.plans.credit.applications import validate_applications
from emberline.plans.credit.backfill import store_scores
from emberline.plans.credit.scorers import Scorer, score_by_formula, score_customers
from emberline.schemas import SCORE, SCORE_REQUEST
from emberline.sources.dated import BatchLayout
from emberline.sources.inputs import stream_input
from emberline.sources.lake import Lake
from emberline.sources.scratch import materialize
from emberline.streaming.runner import MicroBatch, for_each_batch

SCORED_APPLICATIONS = "scored_applications"
SCORED_LAYOUT = BatchLayout("day", time_column="submitted_at")


def start_scoring(
    lake: Lake,
    applications: DataFrame,
    every: str | None = None,
    scorer: Scorer = score_by_formula,
) -> StreamingQuery:
    """Score each valid application once and enrich it with the customer's stored score.

    Invalid applications are quarantined. Redelivered applications are dropped before scoring.
    """
    store = lake.dated(SCORED_APPLICATIONS, SCORED_LAYOUT)
    customer_table = lake.customers()

    @lru_cache(maxsize=1)
    def can_broadcast_scores(version: int) -> bool:
        """Return whether the stored scores can be broadcast. Cached per table version."""
        return fits_broadcast(_stored_scores(customer_table.read()))

    def process_batch(batch: MicroBatch) -> None:
        validated = validate_applications(batch.rows)
        lake.quarantine("applications", validated.invalid.distinct(), batch.label)
        valid_df = validated.valid.withColumn("day", col("submitted_at").cast("date"))
        base_columns = ["day", "submitted_at", "application_id"]
        new_df, _ = find_new_rows(
            store,
            valid_df.select(*base_columns, *SCORE_REQUEST.names),
            ["application_id"],
        )
        scored_df = score_customers(new_df, scorer)
        use_broadcast = can_broadcast_scores(customer_table.version())
        customers_df = (
            customer_table.read()
            if use_broadcast
            else customer_table.read_keys(scored_df.select("user_id"))
        )
        scored_df = lookup(
            scored_df, _stored_scores(customers_df), ["user_id"], "left", use_broadcast
        )
        is_known = col("known").isNotNull().alias("known_customer")
        store.append(
            scored_df.select(
                *base_columns, "user_id", *SCORE.names, is_known, "stored_score"
            )
        )

    return for_each_batch(applications, process_batch, lake, SCORED_APPLICATIONS, every)


def _stored_scores(customers_df: DataFrame) -> DataFrame:
    stored_score = col("credit_score").alias("stored_score")
    return customers_df.select("user_id", lit(True).alias("known"), stored_score)


def start_score_updates(
    lake: Lake, results: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update each existing customer with their latest complete result, regardless of arrival order.

    The streaming state holds each user's latest result so far and never emits an older one, so
    applying a micro-batch is idempotent.
    """
    complete_df = results.dropna(subset=["user_id", *SCORE.names])
    latest_df = latest_per_key(complete_df, ["user_id"], ["scored_at", "update_id"])

    def process_batch(batch: MicroBatch) -> None:
        store_scores(lake, materialize(batch.rows))

    return for_each_batch(latest_df, process_batch, lake, "score_updates", every)


def stream_score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all applications and return the new and stored scores for each valid one."""
    lake = Lake.trial(spark, data_dir)
    start_scoring(lake, stream_input(spark, data_dir, "applicants")).awaitTermination()
    return (
        lake.dated(SCORED_APPLICATIONS, SCORED_LAYOUT)
        .read()
        .drop("day", "submitted_at")
    )


def stream_apply_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scoring results into the customer table and return its contents."""
    lake = Lake.trial(spark, data_dir)
    start_score_updates(
        lake, stream_input(spark, data_dir, "score_updates")
    ).awaitTermination()
    return lake.customers().read()
