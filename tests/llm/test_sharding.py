import re
import zlib

import pytest
from pyspark.sql.functions import col, lit

from cargolens.errors import ConfigurationError
from cargolens.llm import queries
from cargolens.llm.sharding import SPLITTABLE_FRACTION, fit_kd_tree, assign_slots
from tests.builders import INF, NAN, collect_by_key
from tests.comparison import assert_same_rows, physical_plan
from tests.llm import corpus


def test_kd_tree_splits_grid_into_quadrants(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 AS x", "1000 * (id div 20) AS y"
    )
    tree = fit_kd_tree(grid_df, ["x", "y"], lit(10), target_bytes=1000)
    expected = {
        doc_id: 2 * (doc_id % 20 >= 10) + (doc_id >= 200) for doc_id in range(400)
    }
    assert collect_by_key(tree.assign(grid_df), "doc_id", "shard") == expected
    assert not re.search(
        "NestedLoop|Python|hashpartitioning", physical_plan(tree.assign(grid_df))
    )

    unseen_df = corpus.table(
        spark, "doc_id long, x long, y long", [(1, -5, 10**6), (2, 99, None)]
    )
    assert collect_by_key(tree.assign(unseen_df), "doc_id", "shard") == {1: 1, 2: 2}


def test_kd_tree_splits_at_weighted_median(spark):
    docs_df = corpus.table(
        spark, "doc_id long, size long", enumerate([5, 4, 1, 1, 2, 2, 2, 3])
    )
    tree = fit_kd_tree(docs_df, ["doc_id"], col("size"), shards=2)
    assert collect_by_key(tree.assign(docs_df), "doc_id", "shard") == dict(
        enumerate([0] * 3 + [1] * 5)
    )


def test_only_hot_key_is_split_across_shards(spark, as_if_large):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 2000, 60, id % 143) AS x"
    )
    assigned_pdf = (
        fit_kd_tree(docs_df, ["x"], lit(1), shards=3).assign(docs_df).toPandas()
    )
    assert assigned_pdf.groupby("shard").size().tolist() == pytest.approx(
        [1000] * 3, abs=4
    )
    assert (assigned_pdf[assigned_pdf.x != 60].groupby("x").shard.nunique() == 1).all()


def test_sharding_handles_edge_case_values_duplicates_and_column_collisions(spark):
    rows = [(None, None, None), (1, NAN, -3), (2, -INF, 0)]
    rows += [(3, 1e308, 1), (3, 1e308, 1), (4, -1e308, 1)]
    docs_df = corpus.table(spark, "doc_id long, x double, size long", rows)
    docs_df = corpus.with_extra_columns(docs_df, "point weight shard slot _place")
    assigned_df = assign_slots(
        fit_kd_tree(docs_df, ["x"], col("size"), shards=2).assign(docs_df)
    )
    assert sorted(assigned_df.columns) == sorted(docs_df.columns)
    expected = [(None, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 0), (3, 1, 1), (4, 1, 2)]
    assert_same_rows(assigned_df.select("doc_id", "shard", "slot"), expected)


@pytest.mark.parametrize("goal", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 2}])
def test_fit_requires_exactly_one_positive_sizing_option(spark, goal):
    with pytest.raises(ConfigurationError):
        fit_kd_tree(spark.range(1), ["id"], lit(1), **goal)


def test_shard_documents_balances_bytes_across_shards(spark, small_dir, tmp_path):
    texts = [row["text"] for row in corpus.read_documents(small_dir).values()]
    texts += corpus.EDGE_CASE_TEXTS[:-1]
    data_dir = corpus.write_tables(tmp_path, documents=enumerate(texts))
    result_df = queries.shard_documents(spark, data_dir)
    assert collect_by_key(result_df, "doc_id", "size", "text_crc32") == {
        doc_id: (
            (1, 0)
            if text is None
            else (len(text.encode()) + 1, zlib.crc32(text.encode()))
        )
        for doc_id, text in enumerate(texts)
    }
    result_pdf = result_df.toPandas()
    by_shard = result_pdf.groupby("shard")
    mean_size = result_pdf["size"].sum() / 8
    tolerance = float(max(result_pdf["size"].max(), SPLITTABLE_FRACTION * mean_size))
    assert by_shard["size"].sum().to_dict() == pytest.approx(
        dict.fromkeys(range(8), mean_size), abs=tolerance
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard.slot)
