"""Capture Spark stage metrics for jobs run during a test."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage started in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid4().hex
    stage_metrics = []
    jvm_context.addJobTag(job_tag)
    try:
        yield stage_metrics
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stage_metrics.extend(
        map(jvm_context.statusStore().lastStageAttempt, sorted(stage_ids))
    )
