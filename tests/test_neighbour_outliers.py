"""Tests that neighbour search stays efficient with a few extreme outliers (e.g. from near-zero divisors)."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cargolens.functions.cell_search import CellIndex, CellSearchConfig
from cargolens.operators import neighbours, sampling
from tests.builders import collect_by_key
from tests.test_sampling import brute_force_knn, search

ROWS, OUTLIERS = 3000, 60


@pytest.fixture
def points():
    rng = np.random.default_rng(7)
    values = rng.normal(size=(ROWS, 3)) * [100, 100, 0.01]
    values[:OUTLIERS, 2] = rng.uniform(1e6, 1e7, OUTLIERS) * rng.choice(
        [-1, 1], OUTLIERS
    )
    return values


@pytest.fixture
def outlier_visits(monkeypatch):
    """Return a list that records the number of cells searched for each outlier."""

    def record_visits(visits, options, original=neighbours._answer_visits):
        counts_df = visits.filter(f"row_id < {OUTLIERS}").groupBy("row_id").count()
        counts.extend(collect_by_key(counts_df, "row_id", "count").values())
        return original(visits, options)

    counts = []
    monkeypatch.setattr(neighbours, "_answer_visits", record_visits)
    return counts


def test_exact_search_visits_few_cells_for_outliers(spark, points, outlier_visits):
    assert search(spark, range(ROWS), points, cell_points=50) == brute_force_knn(
        range(ROWS), points
    )
    assert np.median(outlier_visits) <= 2


def test_approximate_search_visits_few_cells_for_outliers(
    spark, points, outlier_visits
):
    actual = search(spark, range(ROWS), points, cell_points=50, slack=0.5)
    for row_id, expected in brute_force_knn(range(ROWS), points).items():
        assert all(
            dist <= 1.5 * exact_dist
            for (dist, _), (exact_dist, _) in zip(actual[row_id], expected)
        )
        assert len(actual[row_id]) == 5
    assert np.median(outlier_visits) <= 2


def test_smote_visits_few_cells_for_outliers(spark, outlier_visits):
    ratio_expr = f"if(id < {OUTLIERS}, 1e7 + id * 1e5, 0) AS y"
    df = spark.range(9000).selectExpr(
        "id AS row_id",
        "int(id < 3000) AS is_delayed",
        "double(id * 617 % 3000) AS x",
        ratio_expr,
    )
    samples_df = sampling.generate_smote_samples(df, ["x", "y"], ["x", "y"])
    neighbour_by_parent = collect_by_key(
        samples_df, "parent_row_id", "neighbour_row_id"
    )
    assert all(
        0 < abs(neighbour_by_parent[parent] - parent) <= 5 for parent in range(OUTLIERS)
    )
    assert np.median(outlier_visits) <= 2


def test_search_with_categorical_features_visits_few_cells_for_outliers(
    spark, points, outlier_visits
):
    points = points.round()
    codes = np.arange(ROWS) % 5
    actual = search(
        spark, range(ROWS), np.c_[points, codes / 4], cell_points=50, codes=1
    )
    assert actual == brute_force_knn(
        range(ROWS), np.c_[points, np.eye(5)[codes][:, 1:]]
    )
    assert np.median(outlier_visits) <= 2


def test_memory_is_bounded_for_queries_equidistant_from_all_cell_points():
    vectors = np.random.default_rng(1).normal(size=(ROWS, 2)).tolist()
    index = CellIndex(
        pa.table({"row_id": range(ROWS), "vector": vectors}),
        CellSearchConfig(5, 0.0, 0),
    )
    queries = {
        "row_id": range(-1000, 0),
        "vector": [[1e30, 0.0]] * 1000,
        "radius": [np.inf] * 1000,
    }
    tracemalloc.start()
    try:
        results = index.nearest(pa.record_batch(queries))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert results["neighbour_row_id"].to_pylist() == [0, 1, 2, 3, 4] * 1000
    assert peak_bytes < 60e6
