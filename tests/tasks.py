"""Helpers for measuring a job's resource usage from Spark task metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_peak_task_memory(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the highest peak execution memory of any task, in bytes."""
    return max(task.peakExecutionMemory() for task in _collect_task_metrics(spark, job))


def count_shuffle_records(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of shuffle records written."""
    return sum(
        task.shuffleWriteMetrics().recordsWritten()
        for task in _collect_task_metrics(spark, job)
    )


def count_input_records(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of records read from files."""
    return sum(
        task.inputMetrics().recordsRead() for task in _collect_task_metrics(spark, job)
    )


def _collect_task_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    metrics = []
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
            metrics += [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
    return metrics
