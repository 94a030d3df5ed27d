"""Portfolio reports: totals by grade, grade migration, score ranks and backtesting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lit,
    try_divide,
)

from emberline.functions.scoring import score_to_reporting_grade
from emberline.operators.keyed import update_by_key
from emberline.operators.lookup import lookup
from emberline.operators.totals import running_totals
from emberline.plans.credit.results import last_listed_results
from emberline.sources.inputs import read_input


def summarize_portfolio(customers: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and mean score by band and entry month, with `all` subtotals."""
    month = date_format(col("created_at").cast("date"), "yyyy-MM")
    by_band_month = customers.groupBy(
        score_to_reporting_grade(col("credit_score")).alias("band"),
        coalesce(month, lit("unknown")).alias("entry_month"),
    ).agg(
        count("*").alias("n_customers"),
        _sum_or_zero("loan_amt").alias("total_loan"),
        _sum_or_zero("income").alias("total_income"),
        F.sum("credit_score").alias("points"),
        count("credit_score").alias("n_scored"),
    )
    metrics = [
        *(
            _sum_or_zero(name).alias(name)
            for name in ("n_customers", "total_loan", "total_income")
        ),
        try_divide(F.sum("points"), F.sum("n_scored")).alias("mean_score"),
    ]
    # Grouping sets replicate every input row, so apply them to the pre-aggregated data.
    # Compute the grand total separately so that it has a row even when there are no customers.
    group_cols = ["band", "entry_month"]
    subtotals = by_band_month.groupingSets(
        [group_cols, ["band"], ["entry_month"]], *group_cols
    ).agg(*metrics)
    grand_total = by_band_month.agg(*metrics)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).fillna(
        "all", group_cols
    )


def preview_migration(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the customer counts and loan totals that `updates` would move between bands."""
    band = score_to_reporting_grade(col("credit_score"))
    before = customers.select(
        "user_id", "loan_amt", "credit_score", band.alias("from_band")
    )
    after = update_by_key(before, last_listed_results(updates).drop("grade"), "user_id")
    transitions = after.groupBy("from_band", band.alias("to_band")).agg(
        count("*").alias("n_customers"), _sum_or_zero("loan_amt").alias("total_loan")
    )
    band_size = F.sum("n_customers").over(Window.partitionBy("from_band"))
    return transitions.withColumn("share", col("n_customers") / band_size)


def rank_by_score(customers: DataFrame) -> DataFrame:
    """Compute each scored customer's rank and percentile, sorting only the distinct scores."""
    scored = customers.filter(col("credit_score").isNotNull()).select(
        "user_id", "credit_score"
    )
    counts = scored.groupBy("credit_score").agg(count("*").alias("holders"))
    cumulative, totals = running_totals(counts, ["credit_score"], ["holders"])
    n_at_or_below = col("holders_before") + col("holders")
    n_scored = lit(totals["holders"])
    ranks = cumulative.select(
        "credit_score",
        (n_scored - n_at_or_below + 1).alias("score_rank"),
        try_divide(n_at_or_below, n_scored).alias("share_at_or_below"),
    )
    ranked = lookup(scored, ranks, ["credit_score"])
    return ranked.select(*scored.columns, "score_rank", "share_at_or_below")


def backtest_scores(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute the ROC curve: the shares of defaulted and repaid loans rejected at each cutoff.

    `auc` is the probability that a defaulted loan has a lower score than a repaid one, with ties
    counted as half. It is derived from running totals to avoid comparing loans pairwise.
    """
    outcomes = (
        loans.filter(col("defaulted").isin(0, 1))
        .groupBy("user_id")
        .agg(
            F.sum("defaulted").alias("bad"),
            count_if(col("defaulted") == 0).alias("good"),
        )
    )
    by_score = (
        outcomes.join(customers.filter(col("credit_score").isNotNull()), "user_id")
        .groupBy("credit_score")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    cumulative, totals = running_totals(by_score, ["credit_score"], ["bad", "good"])
    n_bad, n_good = col("bad"), col("good")
    concordant_pairs = cumulative.agg(
        F.sum(n_good * (col("bad_before") + n_bad / 2))
    ).scalar()
    return cumulative.select(
        "credit_score",
        (n_bad + n_good).alias("n_loans"),
        n_bad.alias("n_defaults"),
        try_divide(col("bad_before") + n_bad, lit(totals["bad"])).alias(
            "defaults_caught"
        ),
        try_divide(col("good_before") + n_good, lit(totals["good"])).alias(
            "repaid_refused"
        ),
        try_divide(concordant_pairs, lit(float(totals["bad"] * totals["good"]))).alias(
            "auc"
        ),
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def grade_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, loans and mean score by grade and entry month, with subtotals."""
    return summarize_portfolio(read_input(spark, data_dir, "customers"))


def grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade migration that would result from applying the pending score updates."""
    customers = read_input(spark, data_dir, "customers")
    return preview_migration(customers, read_input(spark, data_dir, "score_updates"))


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and percentile of each scored customer."""
    return rank_by_score(read_input(spark, data_dir, "customers"))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the stored scores separate defaulted from repaid loans at each cutoff."""
    customers = read_input(spark, data_dir, "customers")
    return backtest_scores(customers, read_input(spark, data_dir, "loan_outcomes"))
