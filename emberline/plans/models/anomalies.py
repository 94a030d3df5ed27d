"""Per-oven anomaly detection, including for readings below the plant-wide limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from emberline.functions.numbers import is_finite
from emberline.functions.temperature import is_in_sensor_range
from emberline.operators.lookup import lookup
from emberline.operators.statistics import histogram, compute_median_and_mad
from emberline.sources.inputs import read_input
from emberline.sources.lake import Lake, tidy

MODEL_TABLE = "models/usual_temperatures"

# DuckDB reference query for `sensor_anomaly_model`; the tests compare their outputs.
SENSOR_ANOMALY_MODEL_SQL = """
WITH stored AS (
    SELECT sensor_id, temperature_c::DOUBLE AS celsius,
           quantile_disc(celsius, 0.5) OVER (PARTITION BY sensor_id) AS usual_c
    FROM sensor_readings WHERE temperature_c BETWEEN 20 AND 150),
model AS (
    SELECT sensor_id, usual_c, quantile_disc(abs(celsius - usual_c), 0.5) AS spread_c
    FROM stored GROUP BY ALL HAVING count(*) >= 30)
SELECT ds, sensor_id, timestamp, temperature, usual_c, spread_c,
       if(temperature > usual_c, 'high', 'low') AS direction
FROM sensor_logs JOIN model USING (sensor_id)
WHERE status = 'on' AND isfinite(temperature) AND abs(temperature - usual_c) > 6 * spread_c
"""


@tidy
def learn_usual_temperatures(lake: Lake, min_readings: int = 30) -> None:
    """Save the median and median absolute deviation (MAD) of each sensor's stored temperatures.

    Medians are used because the stored readings themselves contain outliers.
    """
    celsius = col("temperature_c").cast("double")
    valid = (
        lake.readings()
        .read()
        .filter(col("sensor_id").isNotNull() & is_in_sensor_range(celsius))
    )
    stats = compute_median_and_mad(histogram(valid, "sensor_id", celsius), "sensor_id")
    lake.table(MODEL_TABLE).replace(
        stats.filter(col("n_rows") >= min_readings).withColumnsRenamed(
            {"median": "usual_c", "spread": "spread_c", "n_rows": "n_readings"}
        )
    )


def flag_anomalies(lake: Lake, logs: DataFrame, mad_threshold: float = 6) -> DataFrame:
    """Return active ovens' readings more than `mad_threshold` MADs from their saved median."""
    celsius = col("temperature")
    baseline = col("usual_c")
    active_readings = logs.filter((col("status") == "on") & is_finite(celsius))
    joined = lookup(active_readings, lake.table(MODEL_TABLE).read(), ["sensor_id"])
    direction = when(celsius > baseline, "high").otherwise("low").alias("direction")
    return joined.filter(
        F.abs(celsius - baseline) > mad_threshold * col("spread_c")
    ).select("ds", "sensor_id", "timestamp", celsius, baseline, "spread_c", direction)


def sensor_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new readings that are outliers relative to their sensor's historical baseline."""
    lake = Lake.trial(spark, data_dir)
    learn_usual_temperatures(lake)
    return flag_anomalies(lake, read_input(spark, data_dir, "sensor_logs"))
