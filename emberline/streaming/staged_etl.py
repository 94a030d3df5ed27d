"""Sensor ETL as three independent streaming stages, each reading the previous stage's new files."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from emberline.operators.identity import with_file
from emberline.plans.sensors.etl import CLEAN_LAYOUT, RAW_LAYOUT
from emberline.plans.sensors.readings import clean_readings
from emberline.plans.sensors.targets import target_of
from emberline.schemas import CLEAN_READING, RAW_READING
from emberline.session import set_conf_if_unset
from emberline.sources.database import Database
from emberline.sources.dated import BatchLayout
from emberline.sources.inputs import file_stream_options, stream_input
from emberline.sources.lake import DEMO_RUN_AT, Lake
from emberline.sources.location import Location
from emberline.streaming.runner import MicroBatch, for_each_batch, start

# Maximum number of date partitions a task writes concurrently before it falls back to sorting.
OPEN_DATES = 64


@dataclass(frozen=True)
class StagingArea:
    """A staging directory between two stages, partitioned by logical date.

    Spark's file sink records committed files in its metadata log. The next stage reads only those,
    so it never sees files left by a failed attempt.
    """

    folder: str
    layout: BatchLayout
    schema: StructType

    def writer(self, lake: Lake, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that writes `df` to this directory, partitioned by date.

        Enables concurrent file writers because, by default, Spark sorts each task's entire split
        by date in memory to keep only one file open.
        """
        set_conf_if_unset(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_DATES
        )
        writer = self.layout.format.stream_writer(self.layout.to_folders(df))
        return writer.partitionBy(self.layout.folder_column).option(
            "path", lake.path(self.folder)
        )

    def stream(self, lake: Lake) -> DataFrame:
        """Stream staged rows with their logical date, even if the upstream stage has not run."""
        Location(lake.spark, lake.path(self.folder)).make_folder()
        reader = self.layout.format.stream_reader(
            lake.spark, self.layout.on_disk(self.schema)
        )
        staged_df = reader.options(**file_stream_options()).load(lake.path(self.folder))
        return self.layout.from_folders(staged_df)


RAW_STAGING = StagingArea("hand_offs/raw", RAW_LAYOUT, RAW_READING)
CLEAN_STAGING = StagingArea("hand_offs/clean", CLEAN_LAYOUT, CLEAN_READING)


def start_extract(
    lake: Lake, logs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write the stream of raw readings, unchanged, as JSON batches."""
    return start(
        RAW_STAGING.writer(lake, logs.select("ds", *RAW_READING.names)),
        lake,
        "extract",
        every,
    )


def start_transform(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Filter new JSON files to normal readings, add Fahrenheit and write CSV batches."""
    return start(
        CLEAN_STAGING.writer(lake, clean_readings(RAW_STAGING.stream(lake))),
        lake,
        "transform",
        every,
    )


def start_load(
    lake: Lake, every: str | None = None, database: Database | None = None
) -> StreamingQuery:
    """Append each new CSV file exactly once to the readings table in the lake or `database`."""
    target = target_of(lake, database)

    def load_batch(batch: MicroBatch) -> None:
        if not target.taken(batch.mark):
            quarantine = partial(
                lake.quarantine, "unloadable_hand_offs", label=batch.label
            )
            target.append(batch.rows, batch.mark, quarantine)

    query_name = "load_database" if database else "load"
    return for_each_batch(
        with_file(CLEAN_STAGING.stream(lake)), load_batch, lake, query_name, every
    )


def run_stages(lake: Lake, logs: DataFrame, database: Database | None = None) -> None:
    """Run the stages sequentially, each processing all available input."""
    start_extract(lake, logs).awaitTermination()
    start_transform(lake).awaitTermination()
    start_load(lake, database=database).awaitTermination()


def sensor_etl_staged(
    spark: SparkSession, data_dir: str, run_at: datetime = DEMO_RUN_AT
) -> DataFrame:
    """Stream the raw readings through all three stages and return the readings table."""
    lake = Lake.trial(spark, data_dir, run_at)
    run_stages(lake, stream_input(spark, data_dir, "sensor_logs"))
    return lake.readings().read()
