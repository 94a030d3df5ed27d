"""Matching the stream of applications with the stream of scoring results.

A stream-stream outer join needs a watermark, which would drop late rows, and it pairs each of a
user's applications with every result in the time range. Instead, both streams are stored by event
time, and a micro-batch reads only its own users and the hours in which it can change a match. It
appends the matches it finds. A matched response can only be superseded by an earlier one, so
readers select the earliest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.times import SECONDS_PER_HOUR, add_seconds, seconds_between
from emberline.operators.lookup import prefilter_by_keys
from emberline.plans.credit.results import APPLICATION_TO_RESULT
from emberline.sources.dated import BatchLayout, DatedStore
from emberline.sources.hours import Hours
from emberline.sources.inputs import stream_input
from emberline.sources.lake import Lake
from emberline.sources.scratch import materialize
from emberline.streaming.runner import MicroBatch, for_each_batch

MATCHES = "application_matches"

_APPLICATION_COLUMNS = ["application_id", "user_id", "submitted_at"]
_RESPONSE_COLUMNS = ["update_id", "user_id", "scored_at"]


def earliest_answers(matches_df: DataFrame) -> DataFrame:
    """Return one row per application with its earliest matched response, if any."""
    response = struct("scored_at", "update_id", "wait_seconds")
    earliest = F.min(when(col("scored_at").isNotNull(), response)).alias("answer")
    by_application = matches_df.groupBy("day", *_APPLICATION_COLUMNS)
    return by_application.agg(earliest).select("day", *_APPLICATION_COLUMNS, "answer.*")


MATCH_LAYOUT = BatchLayout("day", time_column="submitted_at", combine=earliest_answers)
RESPONSE_LAYOUT = BatchLayout("day", time_column="scored_at")


def start_matching(
    lake: Lake,
    applications: DataFrame,
    results: DataFrame,
    every: str | None = None,
    max_wait: int = SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Match each application to its user's first result within `max_wait` seconds, if any."""
    match_store = lake.dated(MATCHES, MATCH_LAYOUT)
    response_store = lake.dated("scoring_answers", RESPONSE_LAYOUT)
    submitted_at = col("submitted_at")
    scored_at = col("scored_at")
    events_df = applications.select(*_APPLICATION_COLUMNS).unionByName(
        results.dropna(subset=["user_id", "credit_score"]).select(*_RESPONSE_COLUMNS),
        allowMissingColumns=True,
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(match_store):
            return
        batch_df = materialize(batch.rows)
        new_responses_df = batch_df.filter(scored_at.isNotNull()).select(
            *_RESPONSE_COLUMNS
        )
        if not batch.is_in(response_store):
            response_store.append(
                new_responses_df.withColumn("day", scored_at.cast("date")), batch.mark
            )
        pending_df = batch_df.filter(submitted_at.isNotNull()).select(
            *_APPLICATION_COLUMNS
        )
        if match_store.exists():
            rematch_df = _read_match_candidates(
                match_store,
                new_responses_df,
                add_seconds(scored_at, -max_wait),
                scored_at,
            )
            pending_df = materialize(
                pending_df.unionByName(rematch_df.select(*_APPLICATION_COLUMNS))
            )
        responses_df = _read_match_candidates(
            response_store,
            pending_df,
            submitted_at,
            add_seconds(submitted_at, max_wait),
        )
        matches_df = APPLICATION_TO_RESULT.first_within(
            pending_df.distinct(), responses_df.drop("day"), max_wait
        )
        output_df = matches_df.withColumn(
            "wait_seconds", seconds_between(submitted_at, scored_at)
        )
        match_store.append(
            output_df.withColumn("day", submitted_at.cast("date")), batch.mark
        )

    return for_each_batch(events_df, process_batch, lake, MATCHES, every)


def _read_match_candidates(
    store: DatedStore, df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Read a superset of the stored rows for the users in `df` between their `start` and `end`."""
    return prefilter_by_keys(
        store.read_hours(Hours.of(df, start, end)), df.select("user_id")
    )


def stream_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's response and wait time, both null if not scored within an hour."""
    lake = Lake.trial(spark, data_dir)
    applications = stream_input(spark, data_dir, "applicants")
    results = stream_input(spark, data_dir, "score_updates")
    start_matching(lake, applications, results).awaitTermination()
    matches_df = lake.dated(MATCHES, MATCH_LAYOUT).read()
    return matches_df.select("application_id", "user_id", "update_id", "wait_seconds")
