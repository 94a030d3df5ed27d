"""Commands for the credit jobs."""

from datetime import date, timedelta

from emberline.cli.options import (
    CommandRegistry,
    Run,
    data,
    database,
    lake,
    on_empty,
    option,
    scorer,
)
from emberline.plans.credit import (
    applications,
    backfill,
    onboarding,
    request_bodies,
    results,
)
from emberline.plans.credit import database as in_database
from emberline.plans.models import default_risk, drift

command = CommandRegistry()

test_from = option(
    "--test-from",
    type=date.fromisoformat,
    required=True,
    help="first day of the held-out loans",
)


@command(
    data, lake, option("--strict", action="store_true", help="fail on one invalid row")
)
def validate_applications(ctx: Run) -> None:
    """Write valid applications with typed columns, and quarantine invalid ones."""
    applications.screen_applications(ctx.lake, ctx.read("applicants"), ctx.args.strict)


@command(
    data,
    lake,
    scorer,
    option("--repeat", action="store_true", help="allow inserting nobody"),
)
def insert_scores(ctx: Run) -> None:
    """Score batches of applicants and insert each batch atomically."""
    empty_policy = "pass" if ctx.args.repeat else "error"
    onboarding.insert_scored_batches(
        ctx.lake, ctx.read("applicants"), ctx.scorer, empty_policy
    )


@command(data, lake, scorer)
def upsert_customers(ctx: Run) -> None:
    """Upsert applicants into the customer table, and score the new and changed rows."""
    onboarding.merge_applications(ctx.lake, ctx.read("applicants"), ctx.scorer)


@command(data, lake, scorer)
def reload_customers(ctx: Run) -> None:
    """Overwrite the customer table with the applicants, and score them."""
    onboarding.reload_and_score(ctx.lake, ctx.read("applicants"), ctx.scorer)


@command(lake, scorer, on_empty)
def backfill_scores(ctx: Run) -> None:
    """Backfill missing customer scores. Results from a scoring service are written in chunks."""
    chunk_rows = backfill.REMOTE_CHUNK_ROWS if ctx.args.service_url else None
    backfill.backfill_scores(ctx.lake, ctx.scorer, ctx.args.on_empty, chunk_rows)


@command(data, lake, test_from)
def train_default_model(ctx: Run) -> None:
    """Train the default-risk model on earlier loans, save it, and evaluate it on later ones."""
    default_risk.train_and_test(ctx.lake, ctx.read("loan_outcomes"), ctx.args.test_from)


@command(lake)
def backfill_with_model(ctx: Run) -> None:
    """Backfill missing scores with the model that train-default-model saved in the lake."""
    default_risk.backfill_with_model(ctx.lake)


@command(data, lake, option("--model", help="saved model; default: that of this lake"))
def score_applications(ctx: Run) -> None:
    """Score applications with a saved model, and report those that it cannot score."""
    model_path = ctx.args.model or ctx.lake.path(default_risk.MODEL_TABLE)
    default_risk.score_with_model(ctx.lake, model_path, ctx.read("applicants"))


@command(data, lake)
def measure_drift(ctx: Run) -> None:
    """Report the daily drift of applicants' amounts relative to historical loans."""
    drift_df = drift.measure_drift(ctx.read("loan_outcomes"), ctx.read("applicants"))
    ctx.lake.report("applicant_drift", drift_df)


@command(
    data,
    lake,
    scorer,
    option("--days", type=int, default=365, help="how long a score lasts"),
)
def renew_scores(ctx: Run) -> None:
    """Score the customers whose score is missing or due for renewal."""
    validity_period = timedelta(days=ctx.args.days)
    backfill.renew_scores(
        ctx.lake, ctx.read("score_updates"), validity_period, ctx.scorer
    )


@command(
    data,
    lake,
    option("--screen", action="store_true", help="leave out unsound results"),
)
def apply_results(ctx: Run) -> None:
    """Apply an external scorer's results to the customer table."""
    updates = ctx.read("score_updates")
    if ctx.args.screen:
        updates = (
            results.screen_results(ctx.lake, updates)
            .filter("verdict = 'ok'")
            .drop("verdict")
        )
    results.apply_results(ctx.lake, updates)


@command(data, lake)
def write_score_history(ctx: Run) -> None:
    """Rebuild the customer score history table."""
    results.write_score_history(ctx.lake, ctx.read("score_updates"))


@command(data, lake)
def answer_requests(ctx: Run) -> None:
    """Generate responses to JSON scoring requests in bulk."""
    request_bodies.answer_requests(ctx.lake, ctx.read("score_requests"))


@command(
    lake, option("--max-records", type=int, default=500, help="records per request")
)
def compose_requests(ctx: Run) -> None:
    """Batch unscored customers into JSON request bodies for an external scorer."""
    request_bodies.compose_requests(ctx.lake, ctx.args.max_records)


@command(data, database)
def sql_reload_customers(ctx: Run) -> None:
    """Overwrite the customer table in a SQL database with the input customers."""
    in_database.reload_customers(ctx.database, ctx.read("customers"))


@command(data, database, scorer)
def sql_insert_scores(ctx: Run) -> None:
    """Score the applicants as a single batch and insert them into a SQL database."""
    in_database.insert_in_database(ctx.database, ctx.read("applicants"), ctx.scorer)


@command(lake, database, scorer, on_empty)
def sql_backfill_scores(ctx: Run) -> None:
    """Backfill missing customer scores in place in a SQL database."""
    in_database.backfill_in_database(
        ctx.lake, ctx.database, ctx.scorer, ctx.args.on_empty
    )


@command(data, database)
def sql_apply_results(ctx: Run) -> None:
    """Apply an external scorer's results to a SQL database."""
    in_database.apply_results_in_database(ctx.database, ctx.read("score_updates"))
