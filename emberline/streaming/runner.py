"""Helpers for starting streams that resume from checkpoints and tolerate micro-batch replays."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.sources.lake import Lake
from emberline.sources.manifest import Dataset, CommitMetadata
from emberline.sources.scratch import scratch_scope


@dataclass(frozen=True)
class MicroBatch:
    """The rows and identifiers of one micro-batch. Spark replays the same batch after a failure."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """The label for this batch's table append, so that a replay replaces the earlier write."""
        return f"{self.stream_id}/{self.number}"

    @property
    def mark(self) -> CommitMetadata:
        """The metadata to commit with a write so that `is_in` can detect a replay."""
        return {self.stream_id: self.number}

    def is_in(self, dataset: Dataset) -> bool:
        """Return whether this batch has already been committed to the dataset."""
        return dataset.marks().get(self.stream_id, -1) >= self.number


def start(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the lake under `name`.

    With a trigger interval in `every`, such as `"1 minute"`, the query runs until stopped.
    Otherwise it processes all available data and terminates, which suits scheduled jobs.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    ).start()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    lake: Lake,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that calls `process_batch` on each micro-batch's new or updated rows."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(lake.spark):
            process_batch(MicroBatch(batch_df, f"{name}:{query_id}", batch_id))

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(on_batch),
        lake,
        name,
        every,
    )
