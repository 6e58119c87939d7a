"""The daily full refresh, from CSV exports to the warehouse and the training dataset."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from cargolens.operators import quality
from cargolens.operators.star import FACT_TABLE, STAR_TABLES
from cargolens.plans import dataset, staging, warehouse
from cargolens.plans.runs import RunAttempt
from cargolens.plans.staging import LookupPolicy
from cargolens.plans.workspace import Workspace
from cargolens.session import run_concurrently
from cargolens.sources.datasets import Dataset, Release
from cargolens.sources.weather_service import WeatherService

log = logging.getLogger(__name__)

STAGE_NAMES = ("ingest", "clean", "enrich", "load", "prepare")


class Stage(NamedTuple):
    """A pipeline stage that reads the previous stage's release and publishes to `output`.

    `gates` returns the data quality check results for a release of `output`.
    """

    output: Dataset
    run: Callable[[], object]
    gates: Callable[[Release], DataFrame] | None = None


def build_stages(
    workspace: Workspace,
    source: str | DataFrame,
    service: WeatherService,
    policy: LookupPolicy = LookupPolicy(),
) -> dict[str, Stage]:
    """Build the refresh stages in order. They share only persisted data, so each can run alone.

    `source` is a landing folder of CSV exports, or a raw DataFrame that already has a `row_id`.
    """
    raw = workspace.raw
    cleaned = workspace.cleaned
    enriched = workspace.enriched
    star = workspace.warehouse
    training_data = workspace.training_data
    ingest = staging.ingest if isinstance(source, str) else staging.import_raw
    enrich = partial(staging.enrich, workspace, service=service, policy=policy)
    stages = [
        Stage(raw, lambda: ingest(workspace, source), _run_raw_gates),
        Stage(cleaned, lambda: staging.clean(workspace, raw.read("raw"))),
        Stage(enriched, lambda: enrich(cleaned.read("cleaned"))),
        Stage(
            star,
            lambda: warehouse.load(workspace, enriched.read("enriched")),
            _run_star_gates,
        ),
        Stage(
            training_data,
            lambda: dataset.prepare_dataset(workspace, warehouse.read_star(star)),
        ),
    ]
    return dict(zip(STAGE_NAMES, stages, strict=True))


def run_refresh(
    workspace: Workspace,
    source: str | DataFrame,
    service: WeatherService,
    run_id: str | None = None,
    policy: LookupPolicy = LookupPolicy(),
    last_stage: str = STAGE_NAMES[-1],
) -> None:
    """Run the stages in order, with data quality checks on their output.

    An exception propagates and skips the remaining stages. Failed checks are non-blocking, so the
    checks run concurrently with the next stage. `plans.runs` stores their results and a stage log.

    Calling again with the same `run_id`, such as the business date, resumes that run. A stage
    is complete only once its release is published, so partial output is never reused.
    A stage that has nothing to publish ends the run and leaves downstream tables unchanged.
    """
    run = RunAttempt.start(workspace, run_id or uuid.uuid4().hex)
    workspace.staging.create()
    workspace.dw.create()
    if run.attempt > 1:
        warehouse.register_tables(workspace)

    def run_stage(name: str, stage: Stage) -> None:
        with run.stage(name):
            stage.run()

    def run_checks(stage: Stage, release: Release) -> None:
        run.store_verdicts(stage.gates(release), release)

    upstream, check_tasks = None, []
    for name, stage in build_stages(
        replace(workspace, stamp=run.stamp), source, service, policy
    ).items():
        if completed_release := _find_completed_release(stage, run.run_id, upstream):
            log.info(
                "%s was finished by attempt %d",
                name,
                completed_release.notes["attempt"],
            )
        stage_tasks = [] if completed_release else [partial(run_stage, name, stage)]
        run_concurrently(workspace.spark, stage_tasks + check_tasks)
        upstream = completed_release or _find_completed_release(
            stage, run.run_id, upstream
        )
        if not upstream:
            log.warning("%s had nothing to publish, so the run ends here", name)
            return
        check_tasks = [partial(run_checks, stage, upstream)] if stage.gates else []
        if name == last_stage:
            break
    run_concurrently(workspace.spark, check_tasks)


def build_table_inventory(workspace: Workspace) -> DataFrame:
    """Return each table's row count, total sales and writing attempt after a completed refresh."""
    star = workspace.warehouse.current()
    training_data = workspace.training_data.current()
    releases = {
        "raw": workspace.raw.current(),
        "cleaned": workspace.cleaned.current(),
        "enriched": workspace.enriched.current(),
    }
    sales_tables = (*releases, FACT_TABLE)

    def summarize(name: str, df: DataFrame, release: Release) -> DataFrame:
        sales = (
            coalesce(F.sum("sales"), lit(0.0)) if name in sales_tables else lit(None)
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            sales.cast("double").alias("total_sales"),
            lit(release.notes.get("attempt")).cast("int").alias("written_by_run"),
        )

    releases |= dict.fromkeys(STAR_TABLES, star)
    summary_dfs = [
        summarize(name, release.read(name), release)
        for name, release in releases.items()
    ]
    summary_dfs.append(
        summarize("ml_dataset", dataset.read_export(training_data), training_data)
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def _run_raw_gates(release: Release) -> DataFrame:
    return quality.run_raw_checks(release.read("raw"))


def _run_star_gates(release: Release) -> DataFrame:
    return quality.run_star_checks(warehouse.read_star(release))


def _find_completed_release(
    stage: Stage, run_id: str, upstream: Release | None
) -> Release | None:
    """Return the stage's latest release if this run built it from `upstream`, otherwise None."""
    release = stage.output.latest()
    if release and release.notes.get("run_id") == run_id and release.follows(upstream):
        return release
    return None
