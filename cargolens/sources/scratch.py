"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cargolens.errors import ConfigurationError
from cargolens.sources.files import Folder

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cargolens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    sc = spark.sparkContext
    with _lock:
        if sc not in _application_folders:
            parent = Folder(spark, get_checkpoint_dir(spark))
            _application_folders[sc] = parent.create_temporary("cargolens")
    return f"{_application_folders[sc]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet in shared storage and reading it back.

    Besides truncating lineage, this enables column pruning in later scans and gives the optimizer
    the table's actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
