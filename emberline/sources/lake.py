"""The data lake directory where jobs store tables, batches, quarantined rows and reports."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import wraps
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.times import time_literal
from emberline.schemas import INPUT_TABLES
from emberline.sources.dated import BatchLayout, DatedStore
from emberline.sources.inputs import input_path
from emberline.sources.location import Location
from emberline.sources.scratch import new_scratch_path, scratch_scope
from emberline.sources.table import Table

# Trial runs use a fixed timestamp so that their results are deterministic.
DEMO_RUN_AT = datetime(2024, 3, 18)

_Job = TypeVar("_Job", bound=Callable)

# The sort column of each table that is stored in time order.
_TIME_COLUMNS = {"sensor_readings": "timestamp"}


class _ClockTime(datetime):
    """Marker type for a UTC time read from the system clock rather than supplied by a caller."""


def _now() -> datetime:
    return _ClockTime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Lake:
    """A handle to a data lake, scoped to one run.

    `run_at` is the run's UTC timestamp, written to new rows and reports. `origin` is a directory
    of input tables; a newly created customer or readings table is seeded from the table of the
    same name there. A retry reuses the original `run_id`, or the original `run_at` if it has no id.
    """

    spark: SparkSession
    root: str
    run_at: datetime = field(default_factory=_now)
    origin: str | None = None
    run_id: str | None = None

    @classmethod
    def trial(
        cls, spark: SparkSession, data_dir: str, run_at: datetime = DEMO_RUN_AT
    ) -> Self:
        """Create a lake in the shared scratch directory, with tables seeded from `data_dir`."""
        return cls(spark, new_scratch_path(spark, "lake"), run_at, data_dir)

    @property
    def run_label(self) -> str:
        """The label for this run's writes to a table, so that a retry overwrites them."""
        return self.run_id or self.run_at.isoformat()

    def now(self) -> datetime:
        """Return `run_at` if supplied, else the current time, as streams run long past startup."""
        return _now() if isinstance(self.run_at, _ClockTime) else self.run_at

    def path(self, name: str) -> str:
        """Return the path of `name` in the lake."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        """Return the named table, which may not exist yet."""
        return Table(self.spark, self.path(name), _TIME_COLUMNS.get(name))

    def dated(self, name: str, layout: BatchLayout = BatchLayout()) -> DatedStore:
        """Return the named date-partitioned store, which may not exist yet."""
        return DatedStore(self.spark, self.path(name), layout)

    def customers(self) -> Table:
        """Return the customer table, keyed by `user_id`, creating it if absent."""
        return self._core_table("customers")

    def readings(self) -> Table:
        """Return the readings table, keyed by a generated `id`, creating it if absent."""
        return self._core_table("sensor_readings")

    def quarantine(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Write a job's rejected rows to `quarantine/<name>`."""
        self._record(f"quarantine/{name}", df, label)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a job's report to `reports/<name>`."""
        self._record(f"reports/{name}", df, None)

    def _record(self, name: str, df: DataFrame, label: str | None) -> None:
        """Append `df` with a `run_at` column. A retry overwrites only its own run's rows."""
        with_run_at = df.withColumn("run_at", time_literal(self.run_at))
        self.table(name).append(with_run_at, label or self.run_label)

    def _core_table(self, name: str) -> Table:
        table = self.table(name)
        if table.exists():
            return table
        if self.origin is None:
            return table.create_if_absent(INPUT_TABLES[name])
        if not Location(self.spark, self.origin).exists():
            raise FileNotFoundError(f"there is no origin folder at {self.origin}")
        seed_path = input_path(self.origin, name)
        seed_exists = Location(self.spark, seed_path).exists()
        return table.create_if_absent(
            INPUT_TABLES[name], seed_path if seed_exists else None
        )


def tidy(job: _Job) -> _Job:
    """Decorate a job to clean up its scratch files. It must write all its results to the lake."""

    @wraps(job)
    def wrapper(lake: Lake, *args, **kwargs):
        with scratch_scope(lake.spark):
            return job(lake, *args, **kwargs)

    return wrapper
