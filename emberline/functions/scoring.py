"""The credit score formula (a pseudo-random base plus an income bonus, capped) and grading."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from emberline.functions.draws import DEFAULT_SEED, deterministic_randint
from emberline.functions.numbers import floor_divide

# Formula constants, and the minimum score for each grade in descending order.
MIN_BASE_SCORE = 300
MAX_BASE_SCORE = 600
INCOME_STEP = 1000
POINTS_PER_STEP = 10
SCORE_CAP = 990
GRADE_THRESHOLDS = {"A": 800, "B": 600}
LOWEST_GRADE = "C"

BASE_SALT = "score"
N_BASE_SCORES = MAX_BASE_SCORE - MIN_BASE_SCORE + 1


def base_score(user_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return the pseudo-random base score, which is stable across runs for each customer."""
    return deterministic_randint(
        user_id, BASE_SALT, MIN_BASE_SCORE, MAX_BASE_SCORE, seed
    )


def income_bonus(income: Column) -> Column:
    """Return bonus points for each full `INCOME_STEP`. Negative income gives a negative bonus."""
    return floor_divide(income, INCOME_STEP) * POINTS_PER_STEP


def capped_score(base: Column | int, bonus: Column) -> Column:
    """Return base plus bonus, capped. A plain `least` would turn null into the maximum score."""
    total = bonus + base
    return when(total > SCORE_CAP, SCORE_CAP).otherwise(total)


def credit_score(user_id: Column, income: Column, seed: int = DEFAULT_SEED) -> Column:
    """Compute the credit score as a 64-bit integer. It has no lower bound."""
    return capped_score(base_score(user_id, seed), income_bonus(income))


def score_to_grade(score: Column) -> Column:
    """Map `score` to its grade; null if the score is null."""
    grade_expr = when(score.isNull(), None)
    for grade, min_score in GRADE_THRESHOLDS.items():
        grade_expr = grade_expr.when(score >= min_score, grade)
    return grade_expr.otherwise(LOWEST_GRADE)


def score_to_reporting_grade(score: Column) -> Column:
    """Apply `score_to_grade`, mapping null scores to `unscored`."""
    return coalesce(score_to_grade(score), lit("unscored"))


def score_validation_error(score: Column, grade: Column) -> Column:
    """Return the validation error code for a scoring result, or null if it is valid."""
    return (
        when(score.isNull(), "missing_field")
        .when(score > SCORE_CAP, "above_cap")
        .when(~grade.eqNullSafe(score_to_grade(score)), "wrong_grade")
    )


def count_qualifying_base_scores(min_score: int, bonus: Column) -> Column:
    """Count the possible base scores that reach at least `min_score` with this bonus."""
    count = MAX_BASE_SCORE + bonus - min_score + 1
    return (
        when(count < 0, 0).when(count > N_BASE_SCORES, N_BASE_SCORES).otherwise(count)
    )
