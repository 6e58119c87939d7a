"""Helpers around the Spark session: creating one, scoped settings and concurrent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression dominates planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Within `wide_row_settings`, operators with more columns than this skip whole-stage codegen.
MAX_CODEGEN_FIELDS = 32

_wide_row_contexts: dict[SparkSession, tuple[int, ExitStack]] = {}
_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def wide_row_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for wide rows. This only affects performance.

    Whole-stage codegen fuses a stage into one Java method. For wide rows, the JVM JIT-compiles that
    method late, or never if it exceeds 8,000 bytes. Contexts may overlap across threads; the last
    one to exit restores the session's original setting.
    """
    codegen_settings = {"spark.sql.codegen.maxFields": str(MAX_CODEGEN_FIELDS)}
    with _lock:
        ref_count, exit_stack = _wide_row_contexts.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(session_settings(spark, codegen_settings))
        _wide_row_contexts[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _lock:
            ref_count, exit_stack = _wide_row_contexts.pop(spark)
            if ref_count > 1:
                _wide_row_contexts[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits, allowing AQE to coalesce its partitions."""
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], parallelism: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs share the cluster instead of waiting for each other. The first failure is
    raised only after all actions finish, so none is still writing when the caller sees it.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as model metrics."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
