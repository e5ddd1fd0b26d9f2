"""Helpers for collecting Spark stage metrics in tests."""

import uuid


def collect_stage_metrics(spark, action):
    """Run `action` and return the metrics for the last attempt of each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
