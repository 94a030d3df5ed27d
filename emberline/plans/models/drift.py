"""Feature drift between applicants and the default risk model's training loans.

Drift is measured by the population stability index (PSI) over the deciles of the training loans.
By the usual rule of thumb, a model is due for retraining when PSI stays above 0.25.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    log,
    posexplode,
    when,
)

from emberline.functions.numbers import parse_integer
from emberline.operators.totals import running_totals
from emberline.plans.models.default_risk import has_amounts, filter_trainable_loans
from emberline.sources.inputs import read_input

FEATURES = ["income", "loan_amt"]
BINS = 10
# Added to every bin count so that the logarithm is defined for empty bins.
SMOOTHING = 0.5


def measure_drift(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Return baseline and application counts per day, feature and bin, with the daily `psi`.

    Applications are deduplicated and counted only if both amounts are positive. The result is
    empty if there are no loans.
    """
    loan_values = filter_trainable_loans(loans).unpivot(
        [], FEATURES, "feature", "value"
    )
    value_counts, totals = running_totals(
        loan_values.groupBy(*loan_values.columns).count(),
        loan_values.columns,
        ["count"],
    )
    bin_number = _bin_number(value_counts, totals["count"] // len(FEATURES))
    # One row per feature, so this is safe to broadcast.
    baseline = value_counts.groupBy("feature").agg(
        _sum_by_bin(bin_number, col("count")).alias("baseline")
    )

    amounts = {name: parse_integer(col(name)) for name in FEATURES}
    parsed = applications.withColumns(
        {"day": col("submitted_at").cast("date"), **amounts}
    )
    deduplicated = (
        parsed.filter(has_amounts())
        .select("application_id", "day", *FEATURES)
        .distinct()
    )
    values = deduplicated.unpivot("day", FEATURES, "feature", "value")
    daily_counts = values.groupBy("day", "feature").agg(
        _sum_by_bin(bin_number, lit(1)).alias("counts")
    )
    bins = daily_counts.join(broadcast(baseline), "feature").select(
        "*", posexplode("counts")
    )
    bin_counts = bins.select(
        "day",
        "feature",
        (col("pos") + 1).alias("bin"),
        col("baseline")[col("pos")].alias("n_baseline"),
        col("col").alias("n_applications"),
    )
    day_feature_window = Window.partitionBy("day", "feature")
    smoothed = (col(name) + SMOOTHING for name in ("n_baseline", "n_applications"))
    p, q = (count / F.sum(count).over(day_feature_window) for count in smoothed)
    psi_terms = bin_counts.withColumn("psi", (q - p) * log(q / p))
    return psi_terms.withColumn("psi", F.sum("psi").over(day_feature_window))


def _bin_number(value_counts: DataFrame, n_loans: int) -> Column:
    """Return the bin of `value`: 1 plus the number of its feature's exact deciles below it.

    `value_counts` holds each value's count and the cumulative count before it. Only the decile
    boundaries are collected to the driver.
    """
    n_below = col("count_before") % max(n_loans, 1)
    decile_ranks = lit([-(-k * n_loans // BINS) for k in range(1, BINS)])
    matching_ranks = F.filter(
        decile_ranks, lambda rank: rank.between(n_below + 1, n_below + col("count"))
    )
    deciles = value_counts.select("feature", "value", explode(matching_ranks)).collect()
    is_above = (
        (col("feature") == name) & (col("value") > boundary)
        for name, boundary, _ in deciles
    )
    return sum((condition.cast("int") for condition in is_above), lit(1))


def _sum_by_bin(bin_number: Column, weight: Column) -> Column:
    bins = range(1, BINS + 1)
    return array(*(F.sum(when(bin_number == n, weight).otherwise(0)) for n in bins))


def applicant_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each day's incomes and loan amounts by training loan decile and compute their PSI."""
    loans = read_input(spark, data_dir, "loan_outcomes")
    return measure_drift(loans, read_input(spark, data_dir, "applicants"))
