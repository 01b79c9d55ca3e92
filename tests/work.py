"""Helpers for overriding Spark configuration and collecting stage metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` and ``shuffled`` by the block, populated on exit.

    Automatic broadcast joins are disabled so that queries are planned as for large tables.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # The status store evicts skipped stages first once it reaches its retention limit.
        if tracker.getStageInfo(stage_id):
            attempt = status_store.lastStageAttempt(stage_id)
            metrics.update(
                read=attempt.inputRecords(), shuffled=attempt.shuffleWriteRecords()
            )
