"""Measure the I/O of stages run within a block using Spark task metrics."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def measured_usage(spark):
    """Yield an object populated on exit with shuffle write bytes (`shuffled`) and output bytes (`written`)."""
    sc = spark.sparkContext
    tag = uuid4().hex
    usage = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield usage
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    started_stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in started_stage_ids
    ]
    usage.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    usage.written = sum(stage.outputBytes() for stage in stages)
