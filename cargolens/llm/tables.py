"""Read the corpus input tables, stored as `<name>.parquet` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators.lookups import estimate_size_in_bytes

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}

MIN_TASK_BYTES = 2**20
MAX_SPREAD_BYTES = 2**28


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small table to increase parallelism for CPU-intensive work.

    Each Parquet row group is read by one task, so a small table with few files leaves most cores
    idle. Only such tables are shuffled. Larger tables, and tables with at least one file per core,
    are returned unchanged.
    """
    size_bytes = estimate_size_in_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    needs_repartition = (
        size_bytes <= MAX_SPREAD_BYTES and len(df.inputFiles()) < num_partitions
    )
    return df.repartition(num_partitions) if needs_repartition else df
