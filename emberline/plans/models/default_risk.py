"""A logistic regression model of loan default probability, and credit scores derived from it."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from emberline.functions.logic import is_false_or_null
from emberline.functions.scoring import SCORE_CAP, score_to_grade
from emberline.operators.guards import guard_non_empty
from emberline.plans.credit.applications import validate_applications
from emberline.plans.credit.backfill import select_unscored, store_scores
from emberline.plans.credit.scorers import Scorer, score_by_formula, score_customers
from emberline.plans.models.linear import Features, LinearModel
from emberline.schemas import SCORE
from emberline.sources.inputs import read_input
from emberline.sources.lake import Lake, tidy
from emberline.sources.scratch import materialize
from emberline.sources.table import Table

MODEL_TABLE = "models/default_risk"
ZERO_RISK_SCORE = 1000
MAX_ITERATIONS = 100
DEMO_TEST_FROM = date(2023, 9, 1)

# Clip probabilities so that floating-point rounding never yields exactly 0 or 1.
_MIN_PROBABILITY = 1e-15


def has_amounts() -> Column:
    """Check whether a row has the positive `income` and `loan_amt` that the model requires."""
    return (col("income") > 0) & (col("loan_amt") > 0)


def filter_trainable_loans(loans: DataFrame) -> DataFrame:
    """Return the loans with positive amounts and a known outcome."""
    return loans.filter(has_amounts() & _has_outcome())


def fit_default_model(lake: Lake, loans: DataFrame) -> LinearModel:
    """Fit by unpenalized maximum likelihood on loans with a known outcome, and save the model."""
    train_loans = filter_trainable_loans(loans)
    guard_non_empty(train_loans, "error", "the list of loans to learn from")
    # This estimator takes Newton steps, so it converges to full precision in a few iterations.
    estimator = GeneralizedLinearRegression(
        family="binomial", link="logit", maxIter=MAX_ITERATIONS
    )
    model = LinearModel.fit(estimator, train_loans, _features(), col("defaulted"))
    model.save(lake.table(MODEL_TABLE))
    return model


def load_default_model(spark: SparkSession, model_path: str) -> LinearModel:
    """Load a model saved by `fit_default_model`, raising if `model_path` holds anything else."""
    table = Table(spark, model_path)
    if table.schema().names != ["term", "weight"]:
        raise ValueError(f"{model_path} holds no model")
    model = LinearModel.load(table)
    if model.weights.keys() != _features().keys():
        raise ValueError(
            f"{model_path} holds a model of {sorted(model.weights)}, not of defaults"
        )
    return model


def default_chance(model: LinearModel) -> Column:
    """Return the probability of default, or null unless `income` and `loan_amt` are positive."""
    probability = 1 / (1 + exp(-model.predict(_features())))
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return when(has_amounts(), clipped)


def model_scorer(model: LinearModel) -> Scorer:
    """Build a scorer that converts repayment probability to a score and adds `default_chance`.

    Requests get a null score unless both amounts are positive; see `model_scorer_with_fallback`.
    """

    def score(requests: DataFrame) -> DataFrame:
        raw_score = floor(ZERO_RISK_SCORE * (1 - col("default_chance"))).cast("int")
        return (
            requests.withColumn("default_chance", default_chance(model))
            .withColumn(
                "credit_score",
                when(raw_score > SCORE_CAP, SCORE_CAP).otherwise(raw_score),
            )
            .withColumn("grade", score_to_grade(col("credit_score")))
        )

    return score


def model_scorer_with_fallback(
    model: LinearModel, fallback: Scorer = score_by_formula
) -> Scorer:
    """Build a general-purpose scorer that uses `fallback` for requests the model cannot score."""

    def score(requests: DataFrame) -> DataFrame:
        model_scores = model_scorer(model)(requests.filter(has_amounts())).drop(
            "default_chance"
        )
        return model_scores.unionByName(
            fallback(requests.filter(is_false_or_null(has_amounts())))
        )

    return score


@tidy
def score_with_model(lake: Lake, model_path: str, applications: DataFrame) -> Table:
    """Deduplicate applications, score them with the model at `model_path`, and store the results.

    This does not read loan data or modify the model. Applications that the model cannot score are
    stored with a null score and reported.
    """
    scorer = model_scorer(load_default_model(lake.spark, model_path))
    validated = validate_applications(materialize(applications.distinct())).checked
    reason = when(~col("valid"), concat(lit("invalid "), "errors"))
    flagged = validated.withColumn(
        "reason", reason.when(~has_amounts(), "an amount is not positive")
    )
    id_cols = ["application_id", "user_id"]
    unscorable = flagged.filter(col("reason").isNotNull()).select(*id_cols, "reason")
    lake.report("applications_outside_model", unscorable)
    scored = score_customers(flagged.filter(col("reason").isNull()), scorer)
    results = scored.select(*id_cols, "default_chance", *SCORE.names)
    table = lake.table("model_scores")
    table.replace(
        results.unionByName(unscorable.select(*id_cols), allowMissingColumns=True)
    )
    return table


def train_and_test(lake: Lake, loans: DataFrame, test_from: date) -> DataFrame:
    """Train on loans opened before `test_from`, then predict and report metrics on later loans."""
    train_loans = loans.filter((col("opened_on") < test_from) & has_amounts())
    test_loans = loans.filter((col("opened_on") >= test_from) & has_amounts())
    probability = default_chance(fit_default_model(lake, train_loans))
    predictions = test_loans.select(
        "loan_id", "defaulted", probability.alias("default_chance")
    )

    labelled = predictions.filter(_has_outcome())
    base_rate = train_loans.filter(_has_outcome()).agg(avg("defaulted")).first()[0]
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="default_chance", labelCol="defaulted", numBins=0
    )
    metrics = labelled.agg(
        count("*").alias("n_loans"),
        _log_loss(col("default_chance")).alias("log_loss"),
        _log_loss(lit(base_rate)).alias("base_rate_log_loss"),
        lit(evaluator.evaluate(labelled)).alias("auc"),
    )
    lake.report("default_model_quality", metrics)
    return predictions


def backfill_with_model(lake: Lake) -> DataFrame:
    """Backfill missing customer scores with the saved model and return the new scores.

    Customers with a missing or non-positive amount cannot be scored and are reported instead.
    """
    scorer = model_scorer(load_default_model(lake.spark, lake.path(MODEL_TABLE)))
    unscored = select_unscored(lake.customers().read())
    lake.report(
        "customers_outside_model", unscored.filter(is_false_or_null(has_amounts()))
    )
    scored = score_customers(unscored.filter(has_amounts()), scorer)
    store_scores(lake, scored)
    return scored.select("user_id", "default_chance", *SCORE.names)


def _features() -> Features:
    return {"log_income": log("income"), "log_loan_amt": log("loan_amt")}


def _has_outcome() -> Column:
    return col("defaulted").isin(0, 1)


def _log_loss(probability: Column) -> Column:
    return -avg(
        log(when(col("defaulted") == 1, probability).otherwise(1 - probability))
    )


def train_default_model(
    spark: SparkSession, data_dir: str, test_from: date = DEMO_TEST_FROM
) -> DataFrame:
    """Return each test loan's default probability from a model trained only on earlier loans."""
    loans = read_input(spark, data_dir, "loan_outcomes")
    return train_and_test(Lake.trial(spark, data_dir), loans, test_from)


def model_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing scores with a model trained on all past loans instead of the formula."""
    lake = Lake.trial(spark, data_dir)
    fit_default_model(lake, read_input(spark, data_dir, "loan_outcomes"))
    return backfill_with_model(lake)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, test_from: date = DEMO_TEST_FROM
) -> DataFrame:
    """Train and save a model, then load it in a separate run to score every application."""
    training_lake = Lake.trial(spark, data_dir)
    loans = read_input(spark, data_dir, "loan_outcomes")
    fit_default_model(training_lake, loans.filter(col("opened_on") < test_from))
    scoring_lake = Lake.trial(spark, data_dir)
    applications = read_input(spark, data_dir, "applicants")
    return score_with_model(
        scoring_lake, training_lake.path(MODEL_TABLE), applications
    ).read()
