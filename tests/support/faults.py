"""Fault injection helpers for testing mid-job failures."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

FAULT_MESSAGE = "fault made up for the test"


def inject_fault(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with an expression that fails the Spark task when evaluated."""
    return df.withColumn(
        column, raise_error(FAULT_MESSAGE).cast(df.schema[column].dataType)
    )


def fail(*_args, **_kwargs):
    """Raise the injected fault. Use as a stub to make a step fail before it runs."""
    raise RuntimeError(FAULT_MESSAGE)


def expect_fault():
    """Expect the injected fault, regardless of the exception type Spark wraps it in."""
    return pytest.raises(Exception, match=FAULT_MESSAGE)


def snapshot_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return each file's modification time so tests can verify that no files changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
