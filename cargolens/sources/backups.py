"""Incremental Parquet backups that stay in sync with their source dataset."""

from dataclasses import replace
from functools import partial

from cargolens.session import run_concurrently
from cargolens.sources.datasets import Dataset, Draft, Release

# Keys in the backup's `notes` that track which source folders and partitions have been copied.
_COPIED = "copied_folders"
_COPIED_PARTITIONS = "copied_partitions"


def publish_with_backup(draft: Draft, backup: Dataset | None) -> Release:
    """Copy a draft's tables to the backup dataset, if one is given, then publish the draft.

    The backup is committed only after the draft is published, so a rejected load is never
    restored. For tables that were only appended to, just the new rows are copied.
    """
    if backup is None:
        return draft.publish()
    copy = backup.revise()
    run_concurrently(
        backup.spark,
        [partial(_backup_table, draft, copy, table) for table in draft.schemas],
    )
    release = draft.publish()
    copy.notes.clear()
    copy.publish(
        **draft.notes | {_COPIED: draft.folders, _COPIED_PARTITIONS: draft.partitions}
    )
    return release


def _backup_table(source: Draft, copy: Draft, table: str) -> None:
    source_folders = source.folders[table]
    copied_folders = copy.notes.get(_COPIED, {}).get(table)
    partitions_changed = source.partitions.get(table) != copy.notes.get(
        _COPIED_PARTITIONS, {}
    ).get(table)
    if (
        not copied_folders
        or partitions_changed
        or source_folders[: len(copied_folders)] != copied_folders
    ):
        copy.write(table, source.read(table))
    elif new_folders := source_folders[len(copied_folders) :]:
        copy.append(table, replace(source, folders={table: new_folders}).read(table))
