"""DuckDB reference queries that compute each stream's expected result from the input tables.

The tests compare each stream's final output with the corresponding query.
"""

from emberline.plans.credit.duckdb_sql import (
    NEW_SCORE,
    VALID_APPLICANTS,
    build_score_update_sql,
)
from emberline.plans.sensors.duckdb_sql import (
    DAY,
    FAHRENHEIT,
    SENSOR_TIME_WINDOW,
    PLAUSIBLE_READINGS,
    TIMESTAMPED_READINGS,
)

STREAM_DEDUPE_READINGS_SQL = f"""
SELECT DISTINCT sensor_id, read_at AS timestamp, temperature, {FAHRENHEIT} AS temperature_f
FROM {TIMESTAMPED_READINGS} WHERE temperature < 100
"""

STREAM_HOURLY_TEMPERATURE_SQL = f"""
SELECT sensor_id, date_trunc('hour', read_at) AS hour_start, count(*) AS n_readings,
       count(*) FILTER (temperature >= 100) AS n_hot,
       min(temperature) AS min_c, max(temperature) AS max_c, avg(temperature) AS mean_c
FROM {PLAUSIBLE_READINGS} GROUP BY ALL
"""

STREAM_LATEST_READINGS_SQL = f"""
SELECT sensor_id, read_at, temperature, temperature >= 100 AS is_hot
FROM {TIMESTAMPED_READINGS} WHERE NOT isnan(temperature) AND {DAY} <= ds
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY read_at DESC, temperature DESC) = 1
"""

STREAM_OVERHEAT_ALERTS_SQL = f"""
WITH marked AS (
    SELECT *, date_diff('second', lag(read_at) OVER w, read_at) > 900 AS after_pause
    FROM {TIMESTAMPED_READINGS} WHERE temperature >= 100 AND NOT isnan(temperature) {SENSOR_TIME_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER w AS pauses FROM marked {SENSOR_TIME_WINDOW})
SELECT sensor_id, min(read_at) AS started_at, max(read_at) AS last_hot_at,
       count(DISTINCT read_at) AS n_times, max(temperature) AS peak_c
FROM numbered GROUP BY sensor_id, pauses
"""

STREAM_SCORE_APPLICANTS_SQL = f"""
SELECT a.*, c.user_id IS NOT NULL AS known_customer, c.credit_score AS stored_score
FROM (SELECT DISTINCT application_id, user_id, {NEW_SCORE} FROM {VALID_APPLICANTS}) a
LEFT JOIN customers c ON c.user_id = a.user_id
"""

STREAM_APPLY_SCORE_UPDATES_SQL = build_score_update_sql("""(
SELECT * FROM score_updates WHERE credit_score IS NOT NULL AND grade IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY scored_at DESC, update_id DESC) = 1
)""")

STREAM_MATCH_RESPONSES_SQL = """
SELECT application_id, a.user_id, update_id,
       date_diff('microsecond', submitted_at, scored_at) // 1000000 AS wait_seconds
FROM applicants a LEFT JOIN score_updates u
  ON u.user_id = a.user_id AND credit_score IS NOT NULL
 AND scored_at BETWEEN submitted_at AND submitted_at + INTERVAL 3600 SECOND
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY scored_at, update_id) = 1
"""
