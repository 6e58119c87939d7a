"""Daily run history: the stage execution log and data quality check results."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, collect_set, lit, size

from cargolens.operators import quality
from cargolens.plans.workspace import Workspace
from cargolens.sources.datasets import Dataset, Release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunAttempt:
    """A single attempt at a pipeline run. Run numbers and per-run attempt numbers start at 1."""

    workspace: Workspace
    run_id: str
    number: int
    attempt: int

    @classmethod
    def start(cls, workspace: Workspace, run_id: str) -> Self:
        """Record the start of a run, or of a new attempt if the previous run has the same ID."""
        draft = _get_run_log_dataset(workspace).revise()
        is_resumed = draft.notes.get("run_id") == run_id
        run_number = draft.notes.get("run", 0) + (not is_resumed)
        attempt = draft.notes["attempt"] + 1 if is_resumed else 1
        draft.publish(run=run_number, run_id=run_id, attempt=attempt, stage=None)
        return cls(workspace, run_id, run_number, attempt)

    @property
    def stamp(self) -> dict[str, str | int]:
        return {"run": self.number, "run_id": self.run_id, "attempt": self.attempt}

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Record the duration and outcome of the enclosed block in the run log."""
        log.info("starting %s", name)
        start_time, succeeded = time.monotonic(), False
        try:
            yield
            succeeded = True
        finally:
            outcome = {
                "stage": name,
                "succeeded": succeeded,
                "seconds": time.monotonic() - start_time,
            }
            _get_run_log_dataset(self.workspace).revise().publish(
                **self.stamp, **outcome
            )

    def store_verdicts(self, results_df: DataFrame, release: Release) -> None:
        """Append a release's check results to the history, unless an earlier attempt already did."""
        draft = _get_check_results_dataset(self.workspace).revise()
        dataset_path = release.dataset.path
        if draft.notes.get(dataset_path) != release.number:
            draft.append(
                "verdicts", results_df.select(lit(self.number).alias("run"), "*")
            )
            draft.publish(**{dataset_path: release.number})


def read_stage_log(workspace: Workspace) -> DataFrame:
    """Return one row per stage execution across all runs and attempts."""
    schema = "run int, run_id string, attempt int, stage string, succeeded boolean, seconds double"
    return _get_run_log_dataset(workspace).history(schema).filter("stage IS NOT NULL")


def read_check_results(workspace: Workspace) -> DataFrame:
    """Return the check results of all runs. A run passes if every gate ran and all checks passed."""
    run_window = Window.partitionBy("run")
    has_all_gates = size(collect_set("gate").over(run_window)) == len(quality.GATES)
    run_passed = bool_and("passed").over(run_window) & has_all_gates
    return (
        _get_check_results_dataset(workspace)
        .read("verdicts")
        .withColumn("run_passed", run_passed)
    )


def _get_run_log_dataset(workspace: Workspace) -> Dataset:
    return workspace.dataset("runs")


def _get_check_results_dataset(workspace: Workspace) -> Dataset:
    return workspace.dataset("quality/verdicts")
