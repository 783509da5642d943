"""Helpers for collecting shuffle and write metrics from Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    shuffled: int = 0
    most_writers: int = 0
    memory_of_writers: int = 0


@contextmanager
def traffic_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield shuffle and write metrics for the stages run inside the block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    start_stage_id = _run_marker_stage(spark)
    yield metrics
    end_stage_id = _run_marker_stage(spark)
    for stage_id in range(start_stage_id + 1, end_stage_id):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage_data = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled += stage_data.shuffleWriteBytes()
            if stage_data.outputRecords():
                metrics.most_writers = max(metrics.most_writers, stage_data.numTasks())
                metrics.memory_of_writers += stage_data.peakExecutionMemory()


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a single-stage job and return its stage ID."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    [job_id] = sc.statusTracker().getJobIdsForGroup(job_group_id)
    return sc.statusTracker().getJobInfo(job_id).stageIds[0]
