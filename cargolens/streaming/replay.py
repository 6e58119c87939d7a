"""Replay a stored table as a stream, to backfill a job or test it on historical data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from cargolens.sources.files import FILE_STREAM_OPTIONS
from cargolens.sources.scratch import scratch_path
from cargolens.sources.tables import read_table, table_path

DEFAULT_BATCHES = 3


def replay(df: DataFrame, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Stream all rows of a DataFrame over several micro-batches, in no particular order."""
    spark = df.sparkSession
    replay_dir = scratch_path(df.sparkSession, "replay")
    bucket = pmod(xxhash64(monotonically_increasing_id()), lit(batches))
    df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(replay_dir)

    file_count = spark.read.format("binaryFile").load(replay_dir).count()
    options = {
        **FILE_STREAM_OPTIONS,
        "maxFilesPerTrigger": str(files_per_batch(file_count, batches)),
    }
    return spark.readStream.schema(df.schema).options(**options).parquet(replay_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay an input table, without copying it if it has at least one file per core per batch."""
    df = read_table(spark, data_dir, table_name)
    file_count = len(df.inputFiles())
    if file_count < batches * spark.sparkContext.defaultParallelism:
        return replay(df, batches)
    reader = spark.readStream.schema(df.schema).options(**FILE_STREAM_OPTIONS)
    rate_limited_reader = reader.option(
        "maxFilesPerTrigger", files_per_batch(file_count, batches)
    )
    return rate_limited_reader.parquet(
        table_path(data_dir, table_name), recursiveFileLookup=False
    )


def files_per_batch(file_count: int, batches: int = DEFAULT_BATCHES) -> int:
    return max(1, math.ceil(file_count / batches))
