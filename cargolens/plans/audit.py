"""Audit trail of the shipments and dimension members changed by each warehouse reload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cargolens.errors import MissingDataError
from cargolens.operators.changes import LoadSnapshot, diff_star_schemas
from cargolens.plans.warehouse import read_star
from cargolens.plans.workspace import Workspace
from cargolens.sources.datasets import Release


def audit_last_load(workspace: Workspace) -> DataFrame:
    """Append the current load's changes to the audit trail and return them.

    Loads are identified by release number, so auditing a load is idempotent.
    """
    current = workspace.warehouse.current()
    if not (previous := workspace.warehouse.before(current.number)):
        raise MissingDataError("there is no earlier load to compare with")
    load_cols = {"old_load": lit(previous.number), "new_load": lit(current.number)}

    draft = workspace.dataset("audit/trail").revise()
    if draft.notes.get("new_load") != current.number:
        changes_df = diff_star_schemas(
            _read_load_snapshot(workspace, previous),
            _read_load_snapshot(workspace, current),
        )
        draft.append("changes", changes_df.withColumns(load_cols))
        draft.publish(new_load=current.number)
    return draft.read("changes").filter(col("new_load") == current.number)


def _read_load_snapshot(workspace: Workspace, release: Release) -> LoadSnapshot:
    if not (enriched_release := release.notes.get("enriched_release")):
        raise MissingDataError(
            f"load {release.number} did not come from the enriched layer"
        )
    return LoadSnapshot(
        read_star(release),
        workspace.enriched.release(enriched_release).read("enriched"),
    )
