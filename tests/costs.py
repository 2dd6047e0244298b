"""Collect Spark metrics for the jobs run inside a ``with`` block."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def work_done(spark):
    """Yield a Counter populated on exit with the block's ``jobs``, ``rows_read`` (from files) and ``rows_shuffled``."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    metrics["jobs"] = len(jobs)
    # Long-running sessions evict skipped stages from the status store first; those add nothing to the metrics.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids):
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
