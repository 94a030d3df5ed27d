"""Shared fixtures for the Spark session and test data directories."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from emberline.operators import lookup
from emberline.session import build_session
from emberline.sources.lake import Lake
from emberline.sources.scratch import scratch_scope
from tests.support.tables import EDGE_CASE_ROWS, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Small test jobs finish too quickly to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session
    session.stop()


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over realistic sample data, handwritten edge cases and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), datetime(2024, 3, 18))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input query plans by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 10)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
