"""What the credit queries return, stated plainly in DuckDB SQL over the input tables.

The tests compare each query with its statement here.
"""


def _hash_sql(salt: str) -> str:
    return f"('0x' || md5('42:{salt}:' || user_id)[:8])::BIGINT"


def _band_sql(score: str) -> str:
    return (
        f"CASE WHEN {score} >= 800 THEN 'A' WHEN {score} >= 600 THEN 'B' ELSE 'C' END"
    )


def _reporting_band_sql(score: str) -> str:
    return f"if({score} IS NULL, 'unscored', {_band_sql(score)})"


def _parse_amount_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\.0+)?')
                     THEN try_cast(split_part({text}, '.', 1) AS INT) END"""


_BONUS = "(10 * floor(income / 1000))::INT"
_SCORE = f"least(990, 300 + {_hash_sql('score')} % 301 + {_BONUS})::INT"
NEW_SCORE = f"{_SCORE} AS credit_score, {_band_sql(_SCORE)} AS grade"

_TYPED_APPLICANTS = f"""(
SELECT * REPLACE ({_parse_amount_sql('income')} AS income, {_parse_amount_sql('loan_amt')} AS loan_amt) FROM applicants
)"""
VALID_APPLICANTS = f"""(
SELECT * FROM {_TYPED_APPLICANTS} WHERE length(user_id) <= 50 AND income IS NOT NULL AND loan_amt IS NOT NULL
)"""
_LATEST_SCORE_UPDATES = """(
SELECT * FROM score_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY user_id)
)"""


def build_score_update_sql(results: str) -> str:
    """The customer table with the scores and grades of `results`, which has each user once."""
    return f"""
    SELECT c.* REPLACE (if(u.update_id IS NULL, c.credit_score, u.credit_score) AS credit_score,
                        if(u.update_id IS NULL, c.grade, u.grade) AS grade)
    FROM customers c LEFT JOIN {results} u ON u.user_id = c.user_id
    """


VALIDATE_APPLICANTS_SQL = f"""
SELECT DISTINCT application_id, user_id, income, loan_amt,
       concat_ws(',', if(length(user_id) <= 50, NULL, 'user_id'),
                 if(income IS NULL, 'income', NULL), if(loan_amt IS NULL, 'loan_amt', NULL))
           AS errors,
       errors = '' AS valid
FROM {_TYPED_APPLICANTS}
"""

SCORE_IN_BATCHES_SQL = (
    f"SELECT application_id, user_id, {NEW_SCORE} FROM {VALID_APPLICANTS}"
)

BATCH_KEY_CONFLICTS_SQL = """
WITH keys AS (
    SELECT batch_id, user_id, count(DISTINCT application_id) AS n,
           count(*) OVER (PARTITION BY user_id) AS n_batches
    FROM applicants GROUP BY batch_id, user_id)
SELECT batch_id, sum(n)::BIGINT AS n_rows, sum(if(user_id IS NULL, n, 0))::BIGINT AS n_null_keys,
       count(user_id) FILTER (n > 1) AS n_repeated_keys, count(c.user_id) AS n_stored_keys,
       count(user_id) FILTER (n_batches > 1) AS n_shared_keys,
       n_null_keys + n_repeated_keys + n_stored_keys = 0 AS insertable
FROM keys LEFT JOIN customers c USING (user_id) GROUP BY batch_id
"""

CREDIT_RELOAD_AND_SCORE_SQL = f"""
SELECT user_id, income, loan_amt, {NEW_SCORE}, TIMESTAMP '2024-03-18' AS created_at
FROM {VALID_APPLICANTS} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY application_id DESC) = 1
"""

UPSERT_CUSTOMERS_SQL = f"""
WITH changed AS (
    SELECT a.* REPLACE (if(c.user_id IS NULL, a.created_at, c.created_at) AS created_at)
    FROM ({CREDIT_RELOAD_AND_SCORE_SQL}) a LEFT JOIN customers c ON c.user_id = a.user_id
    WHERE a.income IS DISTINCT FROM c.income OR a.loan_amt IS DISTINCT FROM c.loan_amt)
SELECT * FROM customers WHERE user_id NOT IN (SELECT user_id FROM changed)
UNION ALL SELECT * FROM changed
"""

CREDIT_SCORE_BACKFILL_SQL = f"""
SELECT * FROM customers WHERE credit_score IS NOT NULL OR income IS NULL OR loan_amt IS NULL
UNION ALL
SELECT user_id, income, loan_amt, {NEW_SCORE}, created_at FROM customers c
WHERE c.credit_score IS NULL AND income IS NOT NULL AND loan_amt IS NOT NULL
"""

SCORE_VIA_REMOTE_SERVICE_SQL = CREDIT_SCORE_BACKFILL_SQL

SQL_BACKFILL_SCORES_SQL = CREDIT_SCORE_BACKFILL_SQL

RESCORE_DUE_CUSTOMERS_SQL = f"""
WITH aged AS (
    SELECT user_id, income, credit_score AS old_score,
           coalesce((SELECT max(scored_at) FROM score_updates u
                     WHERE u.user_id = c.user_id AND u.credit_score IS NOT NULL),
                    created_at) AS last_scored_at
    FROM customers c WHERE income IS NOT NULL AND loan_amt IS NOT NULL)
SELECT user_id, if(old_score IS NULL, 'unscored', 'expired') AS reason, last_scored_at, old_score,
       {NEW_SCORE}
FROM aged
WHERE old_score IS NULL OR last_scored_at IS NULL
   OR last_scored_at < TIMESTAMP '2024-03-18' - INTERVAL 365 DAY
"""

SQL_READ_UNSCORED_SQL = (
    "SELECT user_id, income, loan_amt FROM customers WHERE credit_score IS NULL"
)

UPDATE_SCORES_BY_KEY_SQL = build_score_update_sql(_LATEST_SCORE_UPDATES)

SQL_UPDATE_SCORES_SQL = UPDATE_SCORES_BY_KEY_SQL

VALIDATE_SCORE_UPDATES_SQL = f"""
SELECT update_id, user_id,
       CASE WHEN user_id IS NULL OR credit_score IS NULL OR grade IS NULL THEN 'missing_field'
            WHEN length(user_id) > 50 THEN 'long_user_id'
            WHEN credit_score > 990 THEN 'above_cap'
            WHEN grade <> {_band_sql('credit_score')} THEN 'wrong_grade' ELSE 'ok' END AS verdict
FROM score_updates
"""

SCORE_HISTORY_SQL = """
WITH in_force AS (
    SELECT * FROM score_updates
    WHERE user_id IS NOT NULL AND credit_score IS NOT NULL AND grade IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY user_id, scored_at)),
changes AS (
    SELECT * FROM in_force WINDOW w AS (PARTITION BY user_id ORDER BY scored_at)
    QUALIFY credit_score IS DISTINCT FROM lag(credit_score) OVER w OR grade <> lag(grade) OVER w)
SELECT user_id, row_number() OVER w::INT AS version, credit_score, grade, scored_at AS valid_from,
       lead(scored_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY scored_at)
"""

SCORE_AT_APPLICATION_SQL = """
SELECT application_id, a.user_id, submitted_at, credit_score, grade, scored_at
FROM applicants a LEFT JOIN score_updates u
  ON u.user_id = a.user_id AND credit_score IS NOT NULL AND scored_at < submitted_at
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY scored_at DESC, update_id DESC) = 1
"""

SEEDED_DRAWS_SQL = f"""
SELECT user_id, (300 + {_hash_sql('score')} % 301)::INT AS base_score,
       {_hash_sql('unit')} / 4294967296 AS unit_draw,
       20 + 130 * {_hash_sql('uniform')} / 4294967296 AS uniform_draw,
       if({_hash_sql('branch')} % 2 = 0, 'process', 'skip') AS branch
FROM customers
"""

SCORE_RANGES_SQL = f"""
WITH outcomes AS (
    SELECT user_id, {_BONUS} AS bonus, least(990, unnest(range(300, 601)) + bonus)::INT AS score
    FROM customers WHERE income IS NOT NULL)
SELECT user_id, bonus, min(score) AS min_score, max(score) AS max_score,
       avg((score >= 800)::INT) AS chance_a, avg((score BETWEEN 600 AND 799)::INT) AS chance_b,
       avg((score < 600)::INT) AS chance_c
FROM customers LEFT JOIN outcomes USING (user_id) GROUP BY ALL
"""

AUDIT_STORED_SCORES_SQL = f"""
SELECT user_id, income, credit_score, grade,
       CASE WHEN credit_score IS NULL THEN if(grade IS NULL, NULL, 'grade_without_score')
            WHEN credit_score > 990 THEN 'above_cap'
            WHEN grade IS DISTINCT FROM {_band_sql('credit_score')} THEN 'wrong_grade'
            WHEN income IS NOT NULL
             AND credit_score NOT IN [least(990, base + {_BONUS}) FOR base IN range(300, 601)]
            THEN 'out_of_reach' END AS finding
FROM customers WHERE finding IS NOT NULL
"""

GRADE_PORTFOLIO_SQL = f"""
WITH labelled AS (
    SELECT *, {_reporting_band_sql('credit_score')} AS b,
           coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS m
    FROM customers)
SELECT coalesce(b, 'all') AS band, coalesce(m, 'all') AS entry_month, count(*) AS n_customers,
       coalesce(sum(loan_amt), 0)::BIGINT AS total_loan,
       coalesce(sum(income), 0)::BIGINT AS total_income, avg(credit_score) AS mean_score
FROM labelled GROUP BY CUBE (b, m)
"""

GRADE_MIGRATION_SQL = f"""
SELECT {_reporting_band_sql('old.credit_score')} AS from_band,
       {_reporting_band_sql('new.credit_score')} AS to_band, count(*) AS n_customers,
       coalesce(sum(old.loan_amt), 0)::BIGINT AS total_loan,
       count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share
FROM customers old JOIN ({UPDATE_SCORES_BY_KEY_SQL}) new USING (user_id)
GROUP BY from_band, to_band
"""

SCORE_PERCENTILES_SQL = """
SELECT user_id, credit_score, rank() OVER (ORDER BY credit_score DESC) AS score_rank,
       cume_dist() OVER (ORDER BY credit_score) AS share_at_or_below
FROM customers WHERE credit_score IS NOT NULL
"""

SCORE_BACKTEST_SQL = """
WITH scores AS (
    SELECT credit_score, sum(defaulted)::BIGINT AS bad, sum(1 - defaulted)::BIGINT AS good
    FROM loan_outcomes JOIN customers USING (user_id)
    WHERE defaulted IN (0, 1) AND credit_score IS NOT NULL GROUP BY credit_score),
curve AS (
    SELECT *, sum(bad) OVER (ORDER BY credit_score) / nullif(sum(bad) OVER (), 0) AS caught,
           sum(good) OVER (ORDER BY credit_score) / nullif(sum(good) OVER (), 0) AS refused
    FROM scores),
strips AS (
    SELECT *,
           (refused - lag(refused, 1, 0) OVER w) * (caught + lag(caught, 1, 0) OVER w) / 2 AS area
    FROM curve WINDOW w AS (ORDER BY credit_score))
SELECT credit_score, bad + good AS n_loans, bad AS n_defaults, caught AS defaults_caught,
       refused AS repaid_refused, sum(area) OVER () AS auc
FROM strips
"""

APPLICANT_DRIFT_SQL = f"""
WITH past AS (
    UNPIVOT (SELECT income, loan_amt FROM loan_outcomes
             WHERE income > 0 AND loan_amt > 0 AND defaulted IN (0, 1))
    ON income, loan_amt INTO NAME feature VALUE amount),
applied AS (
    UNPIVOT (SELECT DISTINCT application_id, submitted_at::DATE AS day, income, loan_amt
             FROM {_TYPED_APPLICANTS} WHERE income > 0 AND loan_amt > 0)
    ON income, loan_amt INTO NAME feature VALUE amount),
bins AS (
    SELECT feature, bin::INT AS bin,
           if(bin = 1, 0, sorted[ceil((bin - 1) * len(sorted) / 10)::INT]) AS above,
           if(bin = 10, 2147483647, sorted[ceil(bin * len(sorted) / 10)::INT]) AS up_to
    FROM (SELECT feature, list(amount ORDER BY amount) AS sorted FROM past GROUP BY ALL),
         range(1, 11) numbers(bin)),
counted AS (
    SELECT day, feature, bin,
           (SELECT count(*) FROM past
            WHERE past.feature = bins.feature AND amount > above AND amount <= up_to) AS n_baseline,
           count(*) FILTER (amount > above AND amount <= up_to) AS n_applications
    FROM bins JOIN applied USING (feature) GROUP BY day, feature, bin, above, up_to),
shares AS (
    SELECT *, (n_baseline + 0.5) / (sum(n_baseline) OVER ten + 5) AS p,
           (n_applications + 0.5) / (sum(n_applications) OVER ten + 5) AS q
    FROM counted WINDOW ten AS (PARTITION BY day, feature))
SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY day, feature) AS psi
FROM shares
"""
