import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cargolens.operators import lookups
from cargolens.plans.workspace import Workspace
from cargolens.session import build_session, session_settings
from tests.hostile_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with task retries, and a time zone far from UTC to expose date bugs."""
    settings = {
        "spark.master": "local[*, 3]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("cargolens tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    prefix = f"test_{uuid.uuid4().hex[:8]}_"
    return Workspace(
        spark, str(tmp_path / "work space"), prefix, str(tmp_path / "backup")
    )


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(lookups, "ALWAYS_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
