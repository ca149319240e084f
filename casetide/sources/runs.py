"""Restart markers that let a multi-stage job resume after its last completed stage."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from casetide.sources import files

log = logging.getLogger(__name__)

_TIME_FORMAT = "%Y%m%d%H%M%S%f"


@dataclass(frozen=True)
class Run:
    """A single job run. Its ID and start time are stable across restarts."""

    spark: SparkSession
    folder: str
    id: str

    @property
    def started_at(self) -> datetime:
        return datetime.strptime(self.id.split("_")[0], _TIME_FORMAT)

    def _marker(self, name: str) -> str:
        return f"{self.folder}/{self.id}/{name}"

    def has(self, marker: str) -> bool:
        return files.exists(self.spark, self._marker(marker))

    def mark(self, marker: str, text: str = "") -> None:
        files.write_text(self.spark, self._marker(marker), text)

    def can_resume(self, arguments: str) -> bool:
        """Return whether this run was started with the same arguments and has not finished."""
        if self.has("finished") or not self.has("started"):
            return False
        return files.read_text(self.spark, self._marker("started")) == arguments

    def stage(self, name: str, stage_fn: Callable[[], object]) -> None:
        """Call ``stage_fn`` unless this run already completed the stage. It must be safe to retry."""
        if self.has(f"stage_{name}"):
            log.info("run %s: stage %s is already complete", self.id, name)
            return
        stage_fn()
        self.mark(f"stage_{name}")


def get_scheduled_run(
    spark: SparkSession, folder: str, job: str, run_time: datetime, arguments: str
) -> Run:
    """Return the run keyed by job, time and arguments, so that reruns skip completed stages."""
    run_time = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    digest = uuid.uuid5(uuid.NAMESPACE_URL, f"{job}{arguments}").hex
    return Run(spark, f"{folder}/{job}", f"{run_time:{_TIME_FORMAT}}_{digest}")


@contextmanager
def resumable_run(spark: SparkSession, folder: str, arguments: str) -> Iterator[Run]:
    """Resume the latest run in ``folder`` if unfinished with the same arguments, or start one."""
    run_ids = files.list_names(spark, folder)
    run = Run(spark, folder, run_ids[-1]) if run_ids else None
    if run and run.can_resume(arguments):
        log.warning(
            "resuming the run of %s UTC, without its completed stages", run.started_at
        )
    else:
        run = Run(
            spark, folder, f"{datetime.now(UTC):{_TIME_FORMAT}}_{uuid.uuid4().hex}"
        )
        run.mark("started", arguments)
    yield run
    run.mark("finished")
