import random

import pytest

from cargolens.llm import top_k as search
from tests.builders import INF, NAN
from tests.comparison import assert_same_rows, physical_plan
from tests.llm import corpus


def brute_force_top_k(queries, candidates, k, skip_own=True):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not skip_own
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def make_embeddings(spark, rows, element_type="long"):
    return corpus.table(spark, f"vec_id long, embedding array<{element_type}>", rows)


@pytest.mark.parametrize("block_components", [10**6, 60])
def test_tiling_and_merging_preserve_tie_break_order(
    spark, monkeypatch, block_components
):
    monkeypatch.setattr(search, "TILE_SCORES", 100)
    rng = random.Random(5)
    rows = [
        (i, [rng.randint(-2, 2) if i % 3 else 2 for _ in range(3)]) for i in range(200)
    ]
    rng.shuffle(rows)
    input_dfs = make_embeddings(spark, rows[:50]), make_embeddings(spark, rows)
    result_df = search.search_top_k(
        *input_dfs, 5, block_components=block_components, fan_in=3
    )
    assert "Broadcast" not in physical_plan(
        result_df
    ) and "Cartesian" not in physical_plan(result_df)
    assert_same_rows(result_df, brute_force_top_k(rows[:50], rows, 5))


def test_search_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid_rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2])]
    valid_rows += [(3, []), (4, [-1]), (4, [-1]), (5, [0, 1, 9])]
    df = make_embeddings(
        spark, [*valid_rows, (6, None), (7, [1, None]), (None, [1, 1])]
    )
    df = corpus.with_extra_columns(df, "id vector shard block score")
    assert_same_rows(
        search.search_top_k(df, df, 9), brute_force_top_k(valid_rows, valid_rows, 9)
    )


def test_heavily_duplicated_row_does_not_skew_shards(spark, monkeypatch):
    original_search_shard = search._search_shard

    def search_shard_with_size_limit(block, shard, **options):
        if len(shard) > 60:
            raise MemoryError("the shard is too large")
        return original_search_shard(block, shard, **options)

    monkeypatch.setattr(search, "_search_shard", search_shard_with_size_limit)
    rows = [(i, [i % 7, 1]) for i in range(100)] + [(500, [9, 9])] * 200
    result_df = search.search_top_k(
        make_embeddings(spark, rows[:3]),
        make_embeddings(spark, rows),
        4,
        block_components=60,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:3], rows, 4))


def test_scores_are_clamped_to_long_range(spark):
    df = make_embeddings(spark, [(1, [2**62]), (2, [-(2**62)])])
    result_df = search.search_top_k(df.filter("vec_id = 1"), df, 2, skip_own=False)
    assert_same_rows(result_df, [(1, 1, 1, 2**63 - 1), (1, 2, 2, 1 - 2**63)])


def test_search_handles_double_embeddings_and_empty_inputs(spark):
    valid_rows = [(1, [0.5, 1.0]), (2, [0.25, -2.0])]
    df = make_embeddings(
        spark, [*valid_rows, (3, [NAN, 1.0]), (4, [-INF, 1.0])], "double"
    )
    result_df = search.search_top_k(df, df, 1, skip_own=False)
    assert_same_rows(
        result_df, brute_force_top_k(valid_rows, valid_rows, 1, skip_own=False)
    )
    empty_df = make_embeddings(spark, [], "double")
    assert (
        search.search_top_k(df, empty_df, 1).isEmpty()
        and search.search_top_k(empty_df, df, 1).isEmpty()
    )


def test_nearest_embeddings_matches_reference_sql(spark, small_dir, tmp_path):
    edge_case_rows = [(0, [-0.001, 0.5]), (50, None), (100, [NAN, 1])]
    edge_case_rows += [(-50, [1, 1]), (1, [INF, 1]), (2, [None, 1])]
    for data_dir in (
        small_dir,
        corpus.write_tables(tmp_path, embeddings=edge_case_rows),
    ):
        corpus.assert_query_matches_sql(spark, "nearest_embeddings", data_dir)
