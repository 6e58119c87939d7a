"""Tests for neighbour search against brute force, and for splitting and oversampling invariants."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cargolens.operators import neighbours, sampling
from cargolens.operators.features import MODE_FEATURES, MODEL_FEATURES
from cargolens.operators.sampling import ClassSizes
from cargolens.queries import features
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows, run_sql


def brute_force_knn(ids, points, k=5):
    """Map each id to its k nearest neighbours as (distance, id) tuples by comparing all pairs."""
    ids, points, nearest = np.asarray(ids), np.asarray(points, float), {}
    for row_id, point in zip(ids.tolist(), points):
        distances = np.sqrt(sum((points - point).T ** 2))
        indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != row_id
        ][:k]
        nearest[row_id] = list(zip(distances[indices].tolist(), ids[indices].tolist()))
    return nearest


def collect_neighbors(result_df):
    neighbours_by_id = {}
    for row in sorted(result_df.collect()):
        neighbours_by_id.setdefault(row.row_id, []).append(
            (row.distance, row.neighbour_row_id)
        )
        assert row.neighbour_rank == len(neighbours_by_id[row.row_id])
    return neighbours_by_id


def search(spark, ids, points, **options):
    vectors = pa.array(np.asarray(points, float).tolist(), pa.list_(pa.float64()))
    arrow_table = pa.table({"row_id": pa.array(ids, pa.int64()), "vector": vectors})
    df = spark.createDataFrame(arrow_table)
    return collect_neighbors(neighbours.find_nearest_neighbours(df, **options))


def make_labelled_rows(spark, num_on_time, num_delayed):
    return spark.range(num_on_time + num_delayed).selectExpr(
        "id AS row_id",
        f"int(id < {num_delayed}) AS is_delayed",
        "pow(id, 2) AS x",
        "id % 2 AS tag",
    )


@pytest.fixture(scope="module")
def minority(small_dir):
    """Return the features and exact nearest neighbours of the delayed rows in the sample data."""
    vectors = {
        row[0]: row[2:]
        for row in run_sql("feature_matrix", small_dir)[1]
        if row[1] == 1
    }
    return vectors, brute_force_knn(list(vectors), list(vectors.values()))


@pytest.mark.parametrize("shape", ["lattice", "copies", "heavy tails"])
def test_search_matches_brute_force_across_hundreds_of_cells(spark, shape):
    rng = np.random.default_rng(11)
    points = {
        "lattice": rng.integers(0, 9, (3000, 3)),
        "copies": np.where(
            rng.random((3000, 1)) < 0.4, 1.5, rng.normal(1.5, 1, (3000, 4))
        ),
        "heavy tails": rng.standard_cauchy((3000, 6)) ** 3 * [1e6, 1, 1, 1e-6, 0, 1],
    }[shape]
    ids = rng.choice(10**15, len(points), replace=False) - 10**14
    assert search(spark, ids, points, cell_points=6) == brute_force_knn(ids, points)


def test_cells_stay_small_and_search_stays_exact_beyond_max_depth(spark, monkeypatch):
    def record_cell_sizes(assigned_df, *args, original=neighbours._plan_visits):
        cell_sizes.extend(
            size for _, size in assigned_df.groupBy("cell").count().collect()
        )
        return original(assigned_df, *args)

    monkeypatch.setattr(neighbours, "MAX_DEPTH", 1)
    monkeypatch.setattr(neighbours, "_plan_visits", record_cell_sizes)
    cell_sizes = []
    points = np.random.default_rng(3).normal(size=(600, 3))
    assert search(spark, range(600), points, cell_points=50) == brute_force_knn(
        range(600), points
    )
    assert max(cell_sizes) < 100


def test_category_code_distances_match_one_hot_distances(spark):
    rng = np.random.default_rng(4)
    numeric_values = rng.integers(0, 4, (900, 2))
    codes = rng.integers(0, 9, (900, 2))
    indicators = np.eye(9)[codes][:, :, 1:].reshape(900, -1)
    expected = brute_force_knn(range(900), np.hstack([numeric_values, indicators]))
    options = {"codes": 2, "cell_points": 40, "asking": col("row_id") < 300}
    actual = search(
        spark, range(900), np.hstack([numeric_values, codes / 8]), **options
    )
    assert actual == {row_id: expected[row_id] for row_id in range(300)}


@pytest.mark.parametrize("size", [0, 1, 2, 6, 40])
def test_search_handles_small_classes_of_identical_points(spark, size):
    ids = list(range(size))
    points = [[1.0, 2.0]] * size
    assert search(spark, ids, points) == (
        brute_force_knn(ids, points) if size > 1 else {}
    )


@pytest.mark.parametrize(
    ("on_time", "delayed", "added"), [(5, 5, 0), (9, 1, 0), (9, 0, 0), (2, 99, 97)]
)
def test_oversampling_small_classes(spark, on_time, delayed, added):
    samples = sampling.generate_smote_samples(
        make_labelled_rows(spark, on_time, delayed), ["x"], ["x"]
    ).collect()
    assert len(samples) == added
    assert all(s.is_delayed == 0 and s.tag == s.parent_row_id % 2 for s in samples)
    assert set(Counter(s.parent_row_id for s in samples).values()) <= {48, 49}


def test_oversampling_does_not_depend_on_partitioning(spark, request):
    df = make_labelled_rows(spark, 900, 600)
    expected = sampling.generate_smote_samples(df, ["x"], ["x"]).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        sampling.generate_smote_samples(df.repartition(5), ["x"], ["x"]), expected
    )


@pytest.mark.parametrize(
    ("sizes", "quota"),
    [
        ((70, 30), (21, 9)),
        ((5, 5), (2, 1)),
        ((4, 7), (1, 3)),
        ((0, 1), (0, 1)),
        ((0, 0), (0, 0)),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, quota):
    assert ClassSizes(*sizes).share(Fraction(3, 10)) == ClassSizes(*quota)


def test_stratified_split_has_exact_quotas_and_ignores_order_and_partitioning(
    spark, request
):
    df = make_labelled_rows(spark, 1203, 798)
    split = collect_by_key(
        sampling.stratified_split(df), "row_id", "is_delayed", "subset", "fold"
    )
    counts = Counter(split.values())
    assert (counts[0, "test", None], counts[1, "test", None]) == (361, 240)
    assert [counts[0, "train", fold] for fold in range(5)] == [169, 169, 168, 168, 168]
    assert [counts[1, "train", fold] for fold in range(5)] == [112, 112, 112, 111, 111]
    test_ids = [row_id for row_id, (_, subset, _) in split.items() if subset == "test"]
    assert np.mean(test_ids) == pytest.approx(1000, abs=40)

    request.getfixturevalue("as_if_large")
    repartitioned_split_df = sampling.stratified_split(df.repartition(3))
    assert (
        collect_by_key(repartitioned_split_df, "row_id", "is_delayed", "subset", "fold")
        == split
    )
