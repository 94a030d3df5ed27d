"""Reports on the credit formula: possible scores per customer and an audit of stored scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from emberline.functions.draws import (
    DEFAULT_SEED,
    deterministic_bool,
    uniform_draw,
    unit_draw,
)
from emberline.functions.scoring import (
    GRADE_THRESHOLDS,
    MAX_BASE_SCORE,
    MIN_BASE_SCORE,
    N_BASE_SCORES,
    base_score,
    count_qualifying_base_scores,
    capped_score,
    income_bonus,
    score_validation_error,
)
from emberline.functions.temperature import SENSOR_MAX_CELSIUS, SENSOR_MIN_CELSIUS
from emberline.sources.inputs import read_input


def generate_customer_draws(
    customers: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one draw of each type per customer, determined only by the seed and user ID."""
    key = col("user_id")
    uniform = uniform_draw(key, "uniform", SENSOR_MIN_CELSIUS, SENSOR_MAX_CELSIUS, seed)
    return customers.select(
        key,
        base_score(key, seed).cast("int").alias("base_score"),
        unit_draw(key, "unit", seed).alias("unit_draw"),
        uniform.alias("uniform_draw"),
        when(deterministic_bool(key, "branch", seed), "process")
        .otherwise("skip")
        .alias("branch"),
    )


def compute_score_ranges(customers: DataFrame) -> DataFrame:
    """Compute each customer's bonus, score range and grade probabilities over all base scores."""
    bonus = col("bonus")
    n_at_least_a, n_at_least_b = (
        count_qualifying_base_scores(cutoff, bonus)
        for cutoff in GRADE_THRESHOLDS.values()
    )
    return customers.withColumn(
        "bonus", income_bonus(col("income")).cast("int")
    ).select(
        "user_id",
        bonus,
        capped_score(MIN_BASE_SCORE, bonus).alias("min_score"),
        capped_score(MAX_BASE_SCORE, bonus).alias("max_score"),
        (n_at_least_a / N_BASE_SCORES).alias("chance_a"),
        ((n_at_least_b - n_at_least_a) / N_BASE_SCORES).alias("chance_b"),
        ((N_BASE_SCORES - n_at_least_b) / N_BASE_SCORES).alias("chance_c"),
    )


def audit_scores(customers: DataFrame) -> DataFrame:
    """Return customers with an invalid score or grade, with the first failed check as `finding`."""
    score = col("credit_score")
    grade = col("grade")
    bonus = income_bonus(col("income"))
    is_in_range = score.between(
        capped_score(MIN_BASE_SCORE, bonus), capped_score(MAX_BASE_SCORE, bonus)
    )
    finding = when(
        score.isNull(), when(grade.isNotNull(), "grade_without_score")
    ).otherwise(
        coalesce(
            score_validation_error(score, grade), when(~is_in_range, "out_of_reach")
        )
    )
    audited = customers.select(
        "user_id", "income", score, grade, finding.alias("finding")
    )
    return audited.filter(col("finding").isNotNull())


def seeded_draws(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer's seeded random draws, which are stable across retries and reruns."""
    return generate_customer_draws(read_input(spark, data_dir, "customers"), seed)


def score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's income bonus, possible score range and grade probabilities."""
    return compute_score_ranges(read_input(spark, data_dir, "customers"))


def audit_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose stored score or grade is inconsistent with the formula."""
    return audit_scores(read_input(spark, data_dir, "customers"))
