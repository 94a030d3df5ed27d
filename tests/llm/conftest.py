"""Fixtures for the corpus operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import get_physical_plan


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that result and Parquet write plans have no Python, Cartesian or nested-loop nodes."""
    original_parquet = DataFrameWriter.parquet
    write_plans = []

    def record_plan_and_write(writer, *args, **kwargs):
        write_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def assert_native_plans(result_df):
        for plan in (*write_plans, get_physical_plan(result_df)):
            assert not re.search(
                "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return assert_native_plans
