"""Collect Spark shuffle and output metrics for a block of test code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    shuffled_rows: int = 0
    written_bytes: int = 0
    # Maximum across stages of the average shuffle records read per task.
    rows_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Yield a ResourceUsage that is populated on exit with metrics from the block's Spark jobs."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    usage = ResourceUsage()
    sc.addJobTag(job_tag)
    try:
        yield usage
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    assert len(job_ids) > 0
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id) is None:
            # Spark evicts skipped stages from the status store early.
            continue
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        usage.shuffled_rows += stage.shuffleWriteRecords()
        usage.written_bytes += stage.outputBytes()
        avg_rows_per_task = stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        usage.rows_per_task = max(usage.rows_per_task, avg_rows_per_task)
