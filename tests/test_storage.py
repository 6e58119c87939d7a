"""Tests for dataset publishing, keyed table upserts and scratch storage."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, input_file_name

from cargolens.errors import ConfigurationError, ConflictError, MissingDataError
from cargolens.schemas import INT, build_schema
from cargolens.session import run_concurrently, session_settings, create_small_dataframe
from cargolens.sources import datasets, keyed_tables
from cargolens.sources.backups import publish_with_backup
from cargolens.sources.keyed_tables import KeyedTable
from cargolens.sources.scratch import materialize, get_checkpoint_dir
from tests.builders import collect_by_key
from tests.comparison import physical_plan

KEY_VALUE_SCHEMA = build_schema(key=INT, value=INT)


def test_writes_are_not_visible_until_published(spark, workspace):
    dataset = workspace.dataset("numbers", workspace.dw)
    dataset.store("numbers", spark.range(3))
    previous_release = dataset.current()

    draft = dataset.rebuild()
    draft.write("numbers", spark.range(5))
    assert dataset.read("numbers").count() == workspace.dw.read("numbers").count() == 3
    draft.publish()
    assert dataset.read("numbers").count() == workspace.dw.read("numbers").count() == 5
    assert previous_release.read("numbers").count() == 3


def test_task_failure_during_write_leaves_dataset_unchanged(spark, workspace):
    dataset = workspace.dataset("numbers")
    dataset.store("numbers", spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        dataset.store(
            "numbers",
            spark.range(9).filter("assert_true(id < 8, 'broken row') IS NULL"),
        )
    assert dataset.read("numbers").count() == 3
    assert dataset.store("numbers", spark.range(4)).count() == 4


def test_publishing_stale_draft_raises_conflict(spark, workspace):
    dataset = workspace.dataset("numbers")
    first_draft = dataset.revise()
    stale_draft = dataset.revise()
    first_draft.append("numbers", spark.range(1))
    stale_draft.append("numbers", spark.range(2))
    first_draft.publish()
    with pytest.raises(ConflictError):
        stale_draft.publish()
    assert dataset.read("numbers").count() == 1


def test_overwrite_allows_schema_change(spark, workspace):
    dataset = workspace.dataset("numbers", workspace.dw)
    dataset.store("numbers", spark.range(1))
    dataset.store("numbers", spark.range(1).selectExpr("'a' AS letter"))
    assert workspace.dw.read("numbers").first().asDict() == {"letter": "a"}


def test_current_returns_latest_release(workspace):
    dataset = workspace.dataset("counter")
    with pytest.raises(MissingDataError):
        dataset.current()
    for count in range(1, 20):
        dataset.revise().publish(count=count)
        assert dataset.current().notes["count"] == dataset.current().number == count


def test_backup_is_incremental_and_recovers_from_failed_publish(spark, workspace):
    dataset = workspace.dataset("numbers")
    backup = workspace.backup("numbers")

    def make_append_draft(*bounds):
        draft = dataset.revise()
        draft.append("numbers", spark.range(*bounds))
        return draft

    publish_with_backup(make_append_draft(0, 2), backup)
    initial_folders = backup.current().folders["numbers"]
    first_draft = make_append_draft(2, 4)
    stale_draft = make_append_draft(50, 60)
    publish_with_backup(first_draft, backup)
    assert backup.current().folders["numbers"][:-1] == initial_folders

    with pytest.raises(ConflictError):
        publish_with_backup(stale_draft, backup)
    assert sorted(collect_by_key(backup.read("numbers"), "id")) == list(range(4))
    publish_with_backup(make_append_draft(4, 6), backup)
    assert sorted(collect_by_key(backup.read("numbers"), "id")) == list(range(6))


def test_compaction_merges_small_appends_and_skips_large_folder(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(datasets, "MAX_FOLDERS", 4)
    dataset = workspace.dataset("numbers")
    dataset.store("numbers", spark.range(-10_000, 0))
    [large_folder] = dataset.current().folders["numbers"]
    for i in range(8):
        draft = dataset.revise()
        draft.append("numbers", spark.range(i, i + 1, numPartitions=1))
        folders = draft.publish().folders["numbers"]
        assert folders[0] == large_folder and len(folders) <= 4
    assert sorted(collect_by_key(dataset.read("numbers"), "id")) == list(
        range(-10_000, 8)
    )


def test_only_old_unreferenced_folders_are_obsolete(spark, workspace):
    dataset = workspace.dataset("some/numbers")

    def append_row(draft):
        draft.append("numbers", spark.range(1))
        return draft

    replaced = append_row(dataset.rebuild())
    replaced.publish()
    failed = append_row(dataset.rebuild())
    append_row(dataset.rebuild()).publish()
    append_row(dataset.revise()).publish()
    append_row(dataset.revise())

    assert [ds.path for ds in workspace.datasets()] == [dataset.path]
    assert [Path(path).name for path in dataset.obsolete_folders(1)] == [
        replaced.name,
        failed.name,
    ]
    assert [Path(path).name for path in dataset.obsolete_folders(3)] == [failed.name]


def test_upserts_match_reference_dict_across_minor_and_major_compaction(
    spark, workspace
):
    rng = random.Random(5)
    table = KeyedTable(workspace.dataset("pairs"), ["key"], max_change_sets=2)
    expected = {key: rng.randrange(10**9) for key in range(20_000)}
    table.replace(create_small_dataframe(spark, expected.items(), KEY_VALUE_SCHEMA))

    layouts = set()
    for batch_size in (3, 3, 3, 15_000, 3):
        changes = {
            key: rng.randrange(10**9)
            for key in [None, *rng.sample(range(30_000), batch_size)]
        }
        table.upsert(create_small_dataframe(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert collect_by_key(table.read(), "key", "value") == expected
        folders = table.dataset.current().folders
        layouts.add((folders["base"][0], len(folders.get("changes", []))))
    assert len({base for base, _ in layouts}) == 2
    assert {num_change_sets for _, num_change_sets in layouts} == {0, 1}


def test_small_change_set_does_not_shuffle_large_base_table(spark, workspace):
    table = KeyedTable(workspace.dataset("pairs"), ["key"], precedence=[desc("value")])
    table.replace(spark.range(50_000).selectExpr("int(id) AS key", "5 AS value"))
    table.upsert(
        create_small_dataframe(spark, [(1, 9), (2, 0), (None, 1)], KEY_VALUE_SCHEMA)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        merged_df = table.read()
        assert "LeftAnti" in physical_plan(merged_df)
        assert collect_by_key(merged_df, "key", "value") == dict.fromkeys(
            range(50_000), 5
        ) | {1: 9, None: 1}


def test_change_set_too_large_to_broadcast_does_not_shuffle_base_table(
    spark, workspace, as_if_large, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "BUCKET_BYTES", 100_000)
    table = KeyedTable(workspace.dataset("pairs"), ["key"])
    table.replace(spark.range(10_000).selectExpr("double(id) AS key", "5 AS value"))
    changes_df = spark.sql(
        "SELECT * FROM VALUES (-0D, 9), (NULL, 1) AS changes(key, value)"
    )
    table.upsert(changes_df)
    merged_df = table.read()
    assert physical_plan(merged_df).count("Bucketed: true") == 2
    assert "Bucketed: true" in physical_plan(table.matching(changes_df))
    assert not re.search(
        r"Exchange.*\n(.*Filter.*\n)?.*Bucketed: true", physical_plan(merged_df)
    )
    assert collect_by_key(merged_df, "key", "value") == dict.fromkeys(
        range(10_000), 5
    ) | {0: 9, None: 1}


def test_multi_megabyte_base_table_is_split_across_buckets(spark, workspace):
    table = KeyedTable(workspace.dataset("texts"), ["id"])
    text_expr = " || ".join(f"sha2(string(id * 8 + {part}), 512)" for part in range(8))
    table.upsert(
        materialize(spark.range(16_000).selectExpr("id", f"{text_expr} AS text"))
    )
    bucket_sizes_df = table.read().groupBy(input_file_name()).count()
    assert max(size for _, size in bucket_sizes_df.collect()) < 6000


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    for file in materialize(spark.range(3)).inputFiles():
        assert (
            Path(get_checkpoint_dir(spark).removeprefix("file:")).parent.as_posix()
            in file
        )


def test_cluster_without_checkpoint_dir_raises_configuration_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
