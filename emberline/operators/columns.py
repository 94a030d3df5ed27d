"""Helpers for creating DataFrames and conforming them to a schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def apply_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return `df` with exactly the columns and types of `schema`.

    Missing columns are filled from `defaults`, or with null if there is no default. Columns not in
    the schema raise an error, since they are most likely typos.
    """
    unknown = [name for name in df.columns if name not in schema.names]
    if unknown:
        raise ValueError(f"columns {unknown} are not among {schema.names}")
    missing = {
        name: value
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    return df.withColumns(missing).to(schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select().to(schema).limit(0)


def single_row_dataframe(
    spark: SparkSession, **values: float | int | str | None
) -> DataFrame:
    """Create a single-row DataFrame from scalar values. `None` becomes a null double."""
    columns = (
        (lit(None).cast("double") if value is None else lit(value)).alias(name)
        for name, value in values.items()
    )
    return spark.range(0, 1, 1, 1).select(*columns)
