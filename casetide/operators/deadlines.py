"""A timeout for the current thread's Spark jobs that does not affect jobs from other threads."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark import SparkContext

_POLL_INTERVAL_SECONDS = 0.5
# Fraction of the time spent waiting for cores that counts towards the timeout.
_QUEUED_TIME_WEIGHT = 0.1
_INTERRUPT_PROPERTY = "spark.job.interruptOnCancel"


@contextmanager
def deadline(context: SparkContext, seconds: float) -> Iterator[None]:
    """Cancel the Spark jobs started in the block after ``seconds``, and raise TimeoutError.

    Jobs are tracked by a tag, which Spark propagates to their subqueries and broadcasts. Time spent
    waiting for cores is weighted at 10%, so a job that saturates the cluster does not exhaust the
    timeout of jobs queued behind it, but no job waits indefinitely.
    """
    tag = f"deadline-{uuid.uuid4().hex}"
    finished = Event()
    expired = Event()

    def enforce_timeout() -> None:
        elapsed, last_poll = 0.0, time.monotonic()
        while not finished.wait(_POLL_INTERVAL_SECONDS):
            now = time.monotonic()
            elapsed += (now - last_poll) * (
                _QUEUED_TIME_WEIGHT if _is_queued(context, tag) else 1
            )
            last_poll = now
            if elapsed >= seconds:
                # A query can submit several jobs in sequence, so keep cancelling until it fails.
                expired.set()
                context.cancelJobsWithTag(tag)

    previous_interrupt_setting = context.getLocalProperty(_INTERRUPT_PROPERTY)
    context.setInterruptOnCancel(True)
    context.addJobTag(tag)
    Thread(target=enforce_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        # A failed stage leaves the query's other stages running, so cancel them explicitly.
        context.cancelJobsWithTag(tag)
        if expired.is_set():
            raise TimeoutError(
                f"cancelled at the deadline of {seconds:g} seconds"
            ) from error
        raise
    finally:
        finished.set()
        context.removeJobTag(tag)
        context.setLocalProperty(_INTERRUPT_PROPERTY, previous_interrupt_setting)


def _is_queued(context: SparkContext, tag: str) -> bool:
    """Return whether jobs with this tag have been submitted but have no active tasks."""
    tracker = context.statusTracker()
    jobs = map(
        tracker.getJobInfo, context._jsc.sc().statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = [
        stage
        for job in jobs
        if job and job.status == "RUNNING"
        for stage in job.stageIds
    ]
    stages = filter(None, map(tracker.getStageInfo, stage_ids))
    return bool(stage_ids) and not any(stage.numActiveTasks for stage in stages)
