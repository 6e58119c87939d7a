"""Tests for joins with lookup tables that are too large to broadcast."""

from cargolens.operators import lookups
from cargolens.operators.lookups import Lookup, join_lookups
from cargolens.sources.scratch import materialize
from tests.builders import collect_by_key
from tests.comparison import physical_plan

EXPECTED_LOOKUP_VALUES = {
    row_id: -(row_id % 500) if row_id % 500 < 400 else None for row_id in range(2000)
}


def run_lookup_join(spark):
    df = spark.range(2000).selectExpr("id AS row_id", "nullif(id % 500, 0) AS key")
    lookup_df = materialize(
        spark.range(400).selectExpr("nullif(id, 0) AS key", "-id AS value")
    )
    return join_lookups(df, Lookup(lookup_df, ["key"]))


def test_lookup_with_small_partitions_joins_without_sorting(spark, as_if_large):
    joined = run_lookup_join(spark)
    assert "Sort" not in physical_plan(joined)
    assert collect_by_key(joined, "row_id", "value") == EXPECTED_LOOKUP_VALUES


def test_lookup_with_large_partitions_uses_spillable_sort_merge_join(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookups, "HASHED_BYTES_PER_PARTITION", 1)
    joined = run_lookup_join(spark)
    assert "SortMergeJoin" in physical_plan(joined)
    assert collect_by_key(joined, "row_id", "value") == EXPECTED_LOOKUP_VALUES
