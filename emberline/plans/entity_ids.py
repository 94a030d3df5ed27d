"""Normalize raw sensor and customer IDs to their canonical form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from emberline.functions.ids import CUSTOMER_ID, SENSOR_ID, IdFormat
from emberline.sources.inputs import read_input

# DuckDB reference query for `normalize_entity_ids`; the tests compare their outputs.
NORMALIZE_ENTITY_IDS_SQL = """
WITH ids AS (
    SELECT 'sensor' AS kind, sensor_id AS raw_id, '[Ss][Ee][Nn][Ss][Oo][Rr]_' AS prefix,
           'SENSOR_%d' AS form
    FROM sensor_logs
    UNION ALL SELECT 'user', user_id, '[Cc]', 'C%03d' FROM applicants),
spellings AS (SELECT *, count(*) AS n_rows FROM ids WHERE raw_id IS NOT NULL GROUP BY ALL)
SELECT kind, raw_id, n_rows,
       try_cast(regexp_extract(trim(raw_id, ' '), '^' || prefix || '([0-9]{1,18})$', 1) AS BIGINT)
           AS entity_number,
       printf(form, entity_number) AS canonical_id
FROM spellings
"""


def build_id_mapping(df: DataFrame, column: str, id_format: IdFormat) -> DataFrame:
    """Return each distinct ID with its row count and, if parseable, its number and canonical ID."""
    id_counts = df.groupBy(col(column).alias("raw_id")).agg(count("*").alias("n_rows"))
    return (
        id_counts.filter(col("raw_id").isNotNull())
        .withColumn("entity_number", id_format.parse(col("raw_id")))
        .withColumn("canonical_id", id_format.format(col("entity_number")))
    )


def normalize_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw sensor and customer IDs to their canonical form."""
    sensors = build_id_mapping(
        read_input(spark, data_dir, "sensor_logs"), "sensor_id", SENSOR_ID
    )
    users = build_id_mapping(
        read_input(spark, data_dir, "applicants"), "user_id", CUSTOMER_ID
    )
    return sensors.select(lit("sensor").alias("kind"), "*").unionByName(
        users.withColumn("kind", lit("user"))
    )
