from collections import Counter

import pytest

from cargolens.llm import mixing, queries
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows, largest_partition_share
from tests.llm import corpus


def collect_source_targets(spark, sizes, weights, **options):
    sizes = corpus.table(spark, "source string, source_size long", sizes.items())
    weights = corpus.table(spark, "source string, weight double", weights)
    return collect_by_key(
        mixing.compute_sampling_rates(sizes, weights, **options), "source", "target"
    )


def test_excess_budget_from_capped_sources_is_redistributed(spark):
    sizes = {"a": 10, "b": 100, "c": 500, None: 390}
    targets = collect_source_targets(spark, sizes, zip(sizes, [4, 2, 1, 2]))
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 670 / 3, None: 1340 / 3})


def test_targets_handle_edge_case_weights_and_unreachable_budget(spark):
    sizes = {"a": 10, "b": 10, "c": 10, "d": 10, "e": 0}
    weights = [("a", 1), ("a", 1), ("b", float("nan")), ("c", -1), ("e", 1), ("z", 1)]
    assert collect_source_targets(spark, sizes, weights, budget=1000) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "d": 0,
        "e": 0,
    }


def test_mix_follows_sampling_rates_regardless_of_partitioning(spark, as_if_large):
    source_expr = "CASE WHEN id >= 9500 THEN 'd' WHEN id >= 9000 THEN 'c' WHEN id >= 8000 THEN 'b' END"
    docs_df = spark.range(10_000).selectExpr("id AS doc_id", f"{source_expr} AS source")
    docs_df = corpus.with_extra_columns(docs_df, "rate draw copy _salt")
    rates_df = corpus.table(
        spark, "source string, rate double", [(None, 0.25), ("b", 2.5), ("c", 3)]
    )
    mixed_df = mixing.mix(docs_df, rates_df)
    assert (
        mixed_df.columns == docs_df.columns and largest_partition_share(mixed_df) < 0.2
    )

    rows = mixed_df.collect()
    assert_same_rows(mixing.mix(docs_df.repartition(3), rates_df), rows)
    copy_histogram = Counter(
        (row.source, count) for row, count in Counter(rows).items()
    )
    expected = {(None, 1): 2000, ("b", 2): 500, ("b", 3): 500, ("c", 3): 500}
    assert dict(copy_histogram) == pytest.approx(expected, rel=0.1)


def test_mix_sources_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "a b\tc c", None, "Z"),
        (1, "a b\tc c", None, "Z"),
        (2, " word " * 30_000, None, "a"),
        (3, None, None, "é"),
        (4, "", None, None),
        (5, "one two", None, None),
    ]
    result_df = queries.mix_sources(
        spark, corpus.write_tables(tmp_path, documents=rows)
    )
    expected = [
        (1, 3, 6, 18.0, 9),
        (1, 3, 6, 18.0, 9),
        (2, 30_000, 30_000, 29_984.0, 30_000),
        (3, 0, 0, 0.0, 0),
        (4, 0, 2, 6.0, 0),
        (5, 2, 2, 6.0, 6),
    ]
    assert_same_rows(result_df.drop("source", "rate"), expected)


def test_sampled_size_per_source_is_close_to_target(spark, small_dir):
    result_pdf = queries.mix_sources(spark, small_dir).toPandas()
    by_source = result_pdf.assign(variance=result_pdf["size"] ** 2 / 4).groupby(
        "source"
    )
    weights = [1 + i % 3 for i in range(len(by_source))]
    expected = [result_pdf["size"].sum() * weight / sum(weights) for weight in weights]
    assert by_source.target.first().tolist() == pytest.approx(expected)
    assert (
        (by_source.taken.sum() - expected).abs() < 0.5 * by_source.variance.sum() ** 0.5
    ).all()
