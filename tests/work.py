"""Test helper for collecting Spark stage metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter populated on exit with the block's `read` and `shuffled` row counts and `bytes_collected`."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    # Spark evicts skipped stages from its status store early, so some may be missing.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(jvm_context.statusStore().lastStageAttempt, retained_stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(bytes_collected=stage.resultSize())
