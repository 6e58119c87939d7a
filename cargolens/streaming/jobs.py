"""Sinks for the streaming jobs, all exactly-once across restarts.

The jobs set no watermark, because late data must never be dropped. State that grows with the
number of keys is stored off-heap in RocksDB, unless the session configures another state store.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cargolens.session import session_settings, create_small_dataframe
from cargolens.sources.keyed_tables import KeyedTable

LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sink and checkpoint. A restart resumes from the checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    defaults: Mapping[str, str]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that processes new input at the given trigger interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        missing_settings = {
            k: v
            for k, v in self.defaults.items()
            if self.spark.conf.get(k, None) is None
        }
        with session_settings(self.spark, missing_settings):
            return self.writer.trigger(**trigger).start()


def build_upsert_job(
    stream_df: DataFrame,
    table: KeyedTable,
    per_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    large_state: bool = False,
) -> StreamJob:
    """Build a job that upserts each micro-batch into a keyed table.

    A replayed batch upserts the same rows again. `per_batch` must return one row per key, as an
    aggregated stream already does.
    """
    spark = stream_df.sparkSession

    def read_output() -> DataFrame:
        if table.dataset.latest():
            return table.read()
        return per_batch(create_small_dataframe(spark, [], stream_df.schema))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(per_batch(batch))

    return build_foreach_batch_job(
        stream_df, upsert_batch, table.dataset.path, read_output, large_state
    )


def build_foreach_batch_job(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    read_output: Callable[[], DataFrame],
    large_state: bool = False,
) -> StreamJob:
    """Build a job that calls `process_batch` with each micro-batch and its batch id.

    `process_batch` must be idempotent, because the last batch may be replayed.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{job_dir}/checkpoint")
    return StreamJob(spark, writer, read_output, _state_defaults(spark, large_state))


def build_append_job(
    stream_df: DataFrame,
    job_dir: str,
    partition_by: tuple[str, ...] = (),
    large_state: bool = False,
) -> StreamJob:
    """Build a job that appends to a Parquet table. Spark's file sink commits batches atomically."""
    spark = stream_df.sparkSession
    output_path = f"{job_dir}/table"
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .options(path=output_path, checkpointLocation=f"{job_dir}/checkpoint")
    )

    def read_output() -> DataFrame:
        return spark.read.schema(stream_df.schema).parquet(output_path)

    return StreamJob(spark, writer, read_output, _state_defaults(spark, large_state))


def _state_defaults(spark: SparkSession, large_state: bool) -> dict[str, str]:
    """Return the default state store settings.

    State partitions are never coalesced, so local mode uses one per core instead of Spark's 200.
    """
    defaults = dict(LARGE_STATE_SETTINGS) if large_state else {}
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
