import pytest

from cargolens.llm import tables
from tests.comparison import assert_same_rows, largest_partition_share
from tests.llm import corpus


@pytest.fixture
def one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", 100)
    data_dir = corpus.write_tables(
        tmp_path, documents=[(i, f"text {i}") for i in range(2000)]
    )
    return tables.read_table(spark, data_dir, "documents")


def test_small_file_is_repartitioned_across_all_cores(spark, one_file):
    repartitioned_df = tables.ensure_parallelism(one_file)
    assert (
        largest_partition_share(repartitioned_df)
        < 1.1 / spark.sparkContext.defaultParallelism
    )
    assert_same_rows(repartitioned_df, one_file.collect())


def test_large_table_is_not_shuffled(one_file, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SPREAD_BYTES", 1000)
    assert tables.ensure_parallelism(one_file) is one_file


def test_table_with_one_file_per_core_is_not_shuffled(spark, one_file, tmp_path):
    table_dir = str(tmp_path / "many")
    one_file.repartition(spark.sparkContext.defaultParallelism).write.parquet(table_dir)
    multi_file_df = spark.read.parquet(table_dir)
    assert tables.ensure_parallelism(multi_file_df) is multi_file_df
