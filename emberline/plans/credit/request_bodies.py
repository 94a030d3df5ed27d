"""Build and process the scoring service's JSON request bodies in bulk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
    zip_with,
)

from emberline.errors import InvalidRecordError
from emberline.functions.draws import DEFAULT_SEED
from emberline.functions.json_records import (
    json_string,
    json_whole_number,
    parse_number_texts,
    parse_record_array,
    write_record_array,
)
from emberline.functions.scoring import (
    credit_score,
    score_to_grade,
    score_validation_error,
)
from emberline.operators.guards import raise_if_any
from emberline.operators.packing import pack_records, unpack_records
from emberline.operators.partitioning import spread
from emberline.plans.credit.backfill import select_unscored
from emberline.schemas import SCORE_REQUEST
from emberline.sources.inputs import read_input
from emberline.sources.lake import Lake, tidy
from emberline.sources.scratch import materialize
from emberline.sources.table import Table

_AMOUNT_COLUMNS = ["income", "loan_amt"]


def score_bodies(requests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add `results` in record order to each valid request, or a rejection `reason` otherwise.

    One invalid record rejects the whole request. Each request is processed within its own row, so
    no shuffle is needed.
    """

    def parse_record(record: Column, raw_amounts: Column) -> Column:
        amounts = (
            json_whole_number(record[name], raw_amounts[name]).alias(name)
            for name in _AMOUNT_COLUMNS
        )
        return struct(json_string(record["user_id"]).alias("user_id"), *amounts)

    def get_record_error(record: Column, index: Column) -> Column:
        field = coalesce(
            *(when(record[name].isNull(), name) for name in SCORE_REQUEST.names)
        )
        return concat(
            lit("invalid "), field, lit(" in record "), (index + 1).cast("string")
        )

    def score_record(record: Column) -> Column:
        score = credit_score(record["user_id"], record["income"], seed)
        return struct(record["user_id"].alias("user_id"), score.alias("credit_score"))

    def add_grade(result: Column) -> Column:
        return result.withField("grade", score_to_grade(result["credit_score"]))

    parsed = parse_record_array(col("body"), SCORE_REQUEST.names)
    records = zip_with(
        parsed, parse_number_texts(col("body"), _AMOUNT_COLUMNS), parse_record
    )
    first_error = get(array_compact(transform("records", get_record_error)), 0)
    reason = when(col("records").isNull(), "not a JSON array of objects").otherwise(
        first_error
    )
    results = when(
        col("reason").isNull(), transform(transform("records", score_record), add_grade)
    )
    return (
        requests.withColumn("records", records)
        .withColumn("reason", reason)
        .withColumn("results", results)
        .drop("records")
    )


def answer_requests(lake: Lake, requests: DataFrame) -> DataFrame:
    """Store a JSON response per accepted request, quarantine the rest, and return all results.

    A request without results produces a single row at position 0.
    """
    is_accepted = col("reason").isNull()
    scored = score_bodies(spread(requests))
    processed = materialize(scored.withColumn("body", when(~is_accepted, col("body"))))
    has_invalid_result = exists(
        "results",
        lambda result: score_validation_error(
            result["credit_score"], result["grade"]
        ).isNotNull(),
    )
    raise_if_any(
        processed.filter(has_invalid_result).select("request_id"),
        InvalidRecordError,
        "unsound responses",
    )

    lake.quarantine("score_requests", processed.filter(~is_accepted).drop("results"))
    response_body = write_record_array(col("results")).alias("body")
    responses = processed.filter(is_accepted).select("request_id", response_body)
    lake.table("score_responses").append(responses, label=lake.run_label)

    exploded = processed.select("request_id", "reason", posexplode_outer("results"))
    position = coalesce(col("pos") + 1, lit(0)).alias("position")
    return exploded.select(
        "request_id", position, is_accepted.alias("accepted"), "col.*"
    )


@tidy
def compose_requests(lake: Lake, max_records: int = 500) -> Table:
    """Batch all unscored customers into request bodies of at most `max_records` and store them."""
    table = lake.table("request_bodies")
    table.replace(pack_records(select_unscored(lake.customers().read()), max_records))
    return table


def score_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record in accepted requests, and one per rejected or empty request."""
    requests = read_input(spark, data_dir, "score_requests")
    return answer_requests(Lake.trial(spark, data_dir), requests)


def pack_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request bodies for the unscored customers and return the unpacked records."""
    return unpack_records(
        compose_requests(Lake.trial(spark, data_dir)).read(), SCORE_REQUEST
    )
