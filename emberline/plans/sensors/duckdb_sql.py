"""DuckDB reference SQL for the sensor queries, run against the input tables.

The tests compare each query's output with its reference query. Where the job generates new ids,
the reference query omits the id column.
"""

READ_AT = r"""
CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND timestamp NOT LIKE '0000%'
     THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END
"""
DAY = "CAST(read_at - INTERVAL 9 HOUR AS DATE)"
FAHRENHEIT = "temperature * 1.8::DOUBLE + 32"

PARSED_LOGS = f"(SELECT *, {READ_AT} AS read_at FROM sensor_logs)"
TIMESTAMPED_READINGS = (
    f"(SELECT * FROM {PARSED_LOGS} WHERE sensor_id IS NOT NULL AND read_at IS NOT NULL)"
)
PLAUSIBLE_READINGS = f"""(
SELECT sensor_id, read_at, temperature FROM {TIMESTAMPED_READINGS} WHERE temperature BETWEEN 20 AND 150
)"""
DISTINCT_READINGS = f"(SELECT DISTINCT * FROM {PLAUSIBLE_READINGS})"
TEMPERATURE_SERIES = f"""(
SELECT sensor_id, read_at, max(temperature) AS temperature FROM {PLAUSIBLE_READINGS} GROUP BY ALL
)"""
SENSOR_TIME_WINDOW = "WINDOW w AS (PARTITION BY sensor_id ORDER BY read_at)"

_RAW_COLUMNS = "sensor_id, timestamp, temperature, status"
_STORED_ROWS = "SELECT * EXCLUDE (id) FROM sensor_readings"
_FLOAT_TEMPERATURES = (
    f"temperature::FLOAT AS temperature_c, ({FAHRENHEIT})::FLOAT AS temperature_f"
)

NORMAL_READINGS_SQL = f"""
SELECT ds, nullif(sensor_id, '') AS sensor_id, read_at AS timestamp, temperature,
       nullif(status, '') AS status, {FAHRENHEIT} AS temperature_f
FROM {PARSED_LOGS} WHERE temperature < 100
"""

LOADABLE_ROWS_SQL = f"""
SELECT nullif(sensor_id, '') AS sensor_id, read_at AS timestamp, {_FLOAT_TEMPERATURES}
FROM {PARSED_LOGS} WHERE temperature < 100 AND coalesce(length(sensor_id), 0) <= 50
"""

ROWS_AFTER_LOAD_SQL = f"""
{_STORED_ROWS} UNION ALL SELECT *, TIMESTAMP '2024-03-18' FROM ({LOADABLE_ROWS_SQL})
"""

ROWS_AFTER_MERGE_SQL = f"""
{_STORED_ROWS}
UNION ALL
SELECT sensor_id, read_at, {_FLOAT_TEMPERATURES}, TIMESTAMP '2024-03-18'
FROM {TIMESTAMPED_READINGS} new
WHERE temperature < 100 AND length(sensor_id) BETWEEN 1 AND 50
  AND NOT EXISTS (
      SELECT 1 FROM sensor_readings s WHERE s.sensor_id = new.sensor_id AND s.timestamp = read_at)
QUALIFY row_number() OVER (PARTITION BY sensor_id, read_at ORDER BY ds DESC, temperature DESC) = 1
"""

SENSOR_EXTRACT_STAGE_SQL = f"""
SELECT 'sensor_data_' || strftime(ds, '%Y%m%d') AS batch_name, {_RAW_COLUMNS} FROM sensor_logs
"""

SCAN_DATED_BATCH_SQL = f"""
SELECT ds, {_RAW_COLUMNS} FROM sensor_logs WHERE (SELECT max(ds) FROM sensor_logs) - ds IN (0, 7)
"""

GUARD_EMPTY_BATCHES_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM sensor_logs)
SELECT ds, count(l.ds) AS n_extracted, count(*) FILTER (temperature < 100) AS n_loadable,
       CASE WHEN n_extracted = 0 THEN 'nothing_to_do'
            WHEN n_loadable = 0 THEN 'empty_load' ELSE 'load' END AS verdict
FROM calendar LEFT JOIN sensor_logs l USING (ds) GROUP BY ds
"""

BATCH_QUALITY_REPORT_SQL = f"""
SELECT ds, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
       count(*) FILTER (temperature < 100) AS n_normal,
       count(*) FILTER (temperature >= 100 AND NOT isnan(temperature)) AS n_hot,
       count(*) FILTER (temperature IS NULL OR isnan(temperature)) AS n_no_temperature,
       count(*) FILTER (read_at IS NULL) AS n_bad_time,
       count(*) FILTER ({DAY} < ds) AS n_late,
       count(*) FILTER ({DAY} > ds) AS n_ahead,
       count(*) - count(DISTINCT row({_RAW_COLUMNS})) AS n_repeats
FROM {PARSED_LOGS} GROUP BY ds
"""

QUARANTINE_REJECTED_READINGS_SQL = f"""
SELECT ds, {_RAW_COLUMNS},
       CASE WHEN temperature IS NULL THEN 'missing'
            WHEN isnan(temperature) THEN 'not_a_number' ELSE 'overheat' END AS reason
FROM sensor_logs WHERE (temperature < 100) IS NOT TRUE
"""

REFILE_LATE_READINGS_SQL = f"""
SELECT CASE WHEN {DAY} <= ds THEN {DAY} ELSE ds END AS event_ds, ds,
       (ds - event_ds)::INT AS days_late, {_RAW_COLUMNS}
FROM {PARSED_LOGS}
"""

LOGICAL_DATES_SQL = f"""
SELECT sensor_id, timestamp, read_at,
       strftime(read_at - INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S') AS utc_text,
       {DAY} AS logical_date, strftime(logical_date, '%Y%m%d') AS ds_nodash,
       logical_date - 7 AS week_before, (read_at - INTERVAL 18 HOUR)::DATE AS date_from_nine
FROM {PARSED_LOGS}
"""

ROUND_READINGS_SQL = """
SELECT sensor_id, timestamp, temperature, printf('%.2f', temperature)::DOUBLE AS rounded
FROM sensor_logs
"""

ROUTE_AND_MERGE_READINGS_SQL = f"""
SELECT ds, {_RAW_COLUMNS}, CASE WHEN temperature < 100 THEN 'process' ELSE 'skip' END AS branch,
       CASE WHEN temperature < 100 THEN {FAHRENHEIT} END AS temperature_f
FROM sensor_logs
"""

DEDUPE_STORED_READINGS_SQL = """
SELECT * FROM sensor_readings
QUALIFY sensor_id IS NULL OR timestamp IS NULL
     OR id = min(id) OVER (PARTITION BY sensor_id, timestamp, temperature_c)
"""

SENSOR_DAILY_SUMMARY_SQL = f"""
SELECT sensor_id, {DAY} AS day, count(*) AS n_readings,
       count(*) FILTER (temperature >= 100) AS n_hot,
       min(temperature) AS min_c, max(temperature) AS max_c, avg(temperature) AS mean_c
FROM {DISTINCT_READINGS} GROUP BY ALL
"""

SENSOR_WEEK_OVER_WEEK_SQL = f"""
WITH daily AS ({SENSOR_DAILY_SUMMARY_SQL})
SELECT d.sensor_id, d.day, d.n_readings, d.mean_c,
       coalesce(p.n_readings, 0) AS prior_n_readings, p.mean_c AS prior_mean_c
FROM daily d LEFT JOIN daily p ON p.sensor_id = d.sensor_id AND p.day = d.day - 7
"""

HOTTEST_SENSORS_PER_DAY_SQL = f"""
SELECT day,
       row_number() OVER (
           PARTITION BY day ORDER BY n_hot DESC, max_c DESC, sensor_id)::INT AS place,
       sensor_id, n_hot, max_c AS peak_c
FROM ({SENSOR_DAILY_SUMMARY_SQL}) WHERE n_hot > 0 QUALIFY place <= 10
"""

OVERHEAT_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, lead(read_at) OVER w AS next_at,
           count(*) FILTER (temperature < 100) OVER w AS recoveries
    FROM {TEMPERATURE_SERIES} {SENSOR_TIME_WINDOW})
SELECT sensor_id, min(read_at) AS started_at, max(read_at) AS last_hot_at,
       last(next_at ORDER BY read_at) AS recovered_at, count(*) AS n_readings,
       max(temperature) AS peak_c
FROM marked WHERE temperature >= 100 GROUP BY sensor_id, recoveries
"""

STUCK_SENSORS_SQL = f"""
WITH marked AS (
    SELECT *, temperature <> lag(temperature) OVER w AS changed FROM {TEMPERATURE_SERIES} {SENSOR_TIME_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (changed) OVER w AS changes FROM marked {SENSOR_TIME_WINDOW})
SELECT sensor_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_readings,
       temperature
FROM numbered GROUP BY sensor_id, changes, temperature HAVING count(*) >= 5
"""

SENSOR_SILENCES_SQL = f"""
SELECT sensor_id, read_at AS last_seen_at, lead(read_at) OVER w AS resumed_at,
       date_diff('second', read_at, coalesce(resumed_at, TIMESTAMP '2024-03-18 09:00:00'))
           AS silent_seconds
FROM (SELECT DISTINCT sensor_id, read_at FROM {TIMESTAMPED_READINGS} WHERE read_at <= '2024-03-18 09:00:00')
{SENSOR_TIME_WINDOW} QUALIFY silent_seconds > 3600
"""

SENSOR_UPTIME_SQL = f"""
WITH states AS (
    SELECT sensor_id, read_at, min(lower(trim(status, ' '))) AS state
    FROM {TIMESTAMPED_READINGS} WHERE lower(trim(status, ' ')) IN ('on', 'off') GROUP BY ALL),
timed AS (
    SELECT *, state <> lag(state) OVER w AS switched,
           least(900, coalesce(date_diff('second', read_at, lead(read_at) OVER w), 0)) AS lasts
    FROM states {SENSOR_TIME_WINDOW})
SELECT sensor_id, {DAY} AS day,
       sum(if(state = 'on', lasts, 0))::BIGINT AS on_seconds,
       sum(if(state = 'off', lasts, 0))::BIGINT AS off_seconds,
       count(*) FILTER (switched) AS n_switches
FROM timed GROUP BY ALL
"""

ROLLING_TEMPERATURE_SQL = f"""
SELECT *, count(*) OVER w AS n_readings, avg(temperature) OVER w AS mean_c,
       max(temperature) OVER w AS max_c
FROM {TEMPERATURE_SERIES}
WINDOW w AS (PARTITION BY sensor_id ORDER BY read_at RANGE INTERVAL 3599 SECOND PRECEDING)
"""

RESAMPLE_READINGS_SQL = f"""
WITH pairs AS (
    SELECT *, lead(read_at) OVER w AS next_at, lead(temperature) OVER w AS next_c
    FROM {TEMPERATURE_SERIES} {SENSOR_TIME_WINDOW}),
grid AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, read_at), next_at, INTERVAL 5 MINUTE))
              AS grid_time
    FROM pairs WHERE date_diff('second', read_at, next_at) <= 1800)
SELECT sensor_id, read_at AS grid_time, temperature, true AS observed
FROM pairs WHERE read_at = time_bucket(INTERVAL 5 MINUTE, read_at)
UNION ALL
SELECT sensor_id, grid_time,
       temperature + (next_c - temperature) * date_diff('second', read_at, grid_time)
                     / date_diff('second', read_at, next_at),
       false
FROM grid WHERE grid_time > read_at
"""

APPROX_FLOODING_SENSORS_SQL = """
SELECT sensor_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM sensor_logs WHERE sensor_id IS NOT NULL GROUP BY sensor_id
QUALIFY 100 * estimated_rows >= total_rows
"""

ARCHIVE_OLD_READINGS_SQL = """
SELECT *, coalesce(timestamp - INTERVAL 9 HOUR, created_at)::DATE AS day,
       CASE WHEN day < DATE '2024-02-16' THEN 'archive' ELSE 'table' END AS store
FROM sensor_readings
"""
