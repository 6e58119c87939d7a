"""Tests for row numbering, lookup joins and quantiles: correctness and skew handling."""

import random

import numpy as np
import pytest
from pyspark import TaskContext

from cargolens.operators.lookups import Lookup, join_lookups, without_keys
from cargolens.operators.ordering import first_per_key, add_row_numbers
from cargolens.operators.quantiles import compute_exact_quantiles
from cargolens.schemas import BIGINT, DOUBLE, TEXT, build_schema
from cargolens.session import create_small_dataframe
from tests.builders import INF, NAN, collect_by_key
from tests.comparison import assert_same_rows, largest_partition_share, physical_plan


def test_first_per_key_preserves_null_values_and_groups_null_keys(spark):
    rows = [(3, None, "late"), (1, None, None), (2, "", "only")]
    df = create_small_dataframe(
        spark, rows, build_schema(row_id=BIGINT, key=TEXT, value=TEXT)
    )
    assert_same_rows(first_per_key(df, ["key"]), rows[1:])


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id AS row_id", "id % 2 AS key")
    plan = physical_plan(first_per_key(df, ["key"]))
    assert plan.index("Exchange") < plan.index("1, Partial")


def test_row_numbering_is_consecutive_and_balanced_for_skewed_ids(spark, as_if_large):
    ids = [-(2**63), 2**63 - 1, *range(10**15, 10**15 + 3000)]
    random.Random(0).shuffle(ids)
    df = create_small_dataframe(spark, [[i] for i in ids], build_schema(row_id=BIGINT))
    numbered = add_row_numbers(df, ["row_id"], "number", start=10)
    assert collect_by_key(numbered, "number", "row_id") == dict(
        enumerate(sorted(ids), 10)
    )
    assert len(numbered.inputFiles()) == 8


def test_row_numbering_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "number").collect() == []


def test_row_numbering_is_correct_after_task_retries(spark, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(0, 2000, 1, 4).mapInArrow(fail_first_attempt, "id bigint")
    assert collect_by_key(add_row_numbers(df, ["id"], "n", 0), "id", "n") == {
        i: i for i in range(2000)
    }


@pytest.mark.parametrize("key_type", ["int", "double", "string"])
@pytest.mark.parametrize(
    "hot_key", ["7", "NULL", "-1"], ids=["member", "null", "unmatched"]
)
def test_skewed_join_key_is_spread_across_partitions(
    spark, as_if_large, hot_key, key_type
):
    key_expr = f"{key_type}(if(id % 2 = 0, {hot_key}, id))"
    df = spark.range(20_000).selectExpr("id AS row_id", f"{key_expr} AS key")
    lookup_key_expr = (
        "nullif(id, 0)" if key_type == "int" else f"{key_type}(nullif(id, 0))"
    )
    lookup_df = spark.range(15_000).selectExpr(
        f"{lookup_key_expr} AS key", "id + 100 AS value"
    )
    joined = join_lookups(df, Lookup(lookup_df, ["key"]))

    values_by_key = collect_by_key(lookup_df, "key", "value")
    assert_same_rows(
        joined, [(*row, values_by_key.get(row.key)) for row in df.collect()]
    )
    assert largest_partition_share(joined) < 0.2


def test_negative_zero_matches_zero_in_shuffle_join(spark, as_if_large):
    df = spark.range(1001).selectExpr("id AS row_id", "-double(ceil(id / 2)) AS key")
    lookup_df = create_small_dataframe(
        spark, [(0.0, "zero")], build_schema(key=DOUBLE, value=TEXT)
    )
    assert collect_by_key(
        join_lookups(df, Lookup(lookup_df, ["key"])).dropna(), "row_id", "value"
    ) == {0: "zero"}


def test_only_tables_within_the_threshold_are_broadcast(spark):
    df = spark.range(1000).selectExpr("id AS row_id", "id AS key")
    small_lookup_df = spark.range(10).selectExpr("id AS key", "id AS value")
    large_lookup_df = spark.range(2_000_000).selectExpr(
        "id AS key", "xxhash64(id) AS value"
    )
    assert "_salt" not in physical_plan(
        join_lookups(df, Lookup(small_lookup_df, ["key"]))
    )
    assert "_salt" in physical_plan(join_lookups(df, Lookup(large_lookup_df, ["key"])))


def test_without_keys_is_null_safe(spark):
    df = create_small_dataframe(spark, [[None], [""], ["a"]], build_schema(key=TEXT))
    existing_keys = create_small_dataframe(
        spark, [[None], [None], ["a"]], build_schema(key=TEXT)
    )
    assert_same_rows(without_keys(df, existing_keys, ["key"]), [[""]])


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = np.random.default_rng(3)
    size = 4002
    columns = {
        "money": rng.normal(20, 60, size).round(4),
        "one_value_dominates": np.where(
            rng.random(size) < 0.6, 5.0, rng.normal(5, 1, size)
        ),
        "every_magnitude": rng.choice([-1, 0, 1], size)
        * 10.0 ** rng.uniform(-320, 300, size),
        "neighbouring_doubles": np.append(1 + np.arange(size - 1) * 2.0**-52, 1.005),
    }
    rows = [
        *zip(*[values.tolist() for values in columns.values()]),
        (None, NAN, INF, -INF),
    ]
    df = create_small_dataframe(
        spark, rows, build_schema(**dict.fromkeys(columns, DOUBLE))
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]

    def reference_quantile(values, p):
        ordered, position = sorted(values), p * (size - 1)
        lower = ordered[int(position)]
        upper = ordered[min(int(position) + 1, size - 1)]
        return lower + (upper - lower) * (position % 1)

    assert compute_exact_quantiles(df, list(columns), probabilities) == {
        name: [reference_quantile(values, p) for p in probabilities]
        for name, values in columns.items()
    }


def test_exact_quantiles_handle_single_value_and_all_null_columns(spark):
    df = create_small_dataframe(
        spark, [(2.5, None)], build_schema(one=DOUBLE, none=DOUBLE)
    )
    assert compute_exact_quantiles(df, ["one", "none"], [0.25]) == {
        "one": [2.5],
        "none": [None],
    }
