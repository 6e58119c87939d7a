"""Test helper for measuring shuffle write size."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the session's tasks while `action` runs."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    action()
    return get_shuffle_write_bytes() - bytes_before
