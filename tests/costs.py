"""Helpers for measuring an action's shuffle size and peak memory usage."""

import tracemalloc
import uuid


def capture_stages(spark, action):
    """Run ``action`` and return the status store data for its Spark stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Skipped stages are the first to be evicted from the status store.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def measure_shuffle_bytes(spark, action):
    return sum(stage.shuffleWriteBytes() for stage in capture_stages(spark, action))


def measure_peak_bytes(action):
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``action``."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
