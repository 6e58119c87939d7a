"""Fault injection for testing recovery from a failed refresh."""

import logging

from pyspark.sql import DataFrame

from cargolens.errors import CargolensError
from cargolens.operators.star import FACT_TABLE
from cargolens.plans.refresh import run_refresh
from cargolens.plans.workspace import Workspace
from cargolens.sources.datasets import Dataset, Draft
from cargolens.sources.weather_service import WeatherService

log = logging.getLogger(__name__)


class InjectedLoadError(CargolensError):
    """Raised to simulate a load failure."""


def simulate_failed_refresh(
    workspace: Workspace, export_dir: str, service: WeatherService, run_id: str
) -> None:
    """Simulate a worst-case refresh failure: new dimensions are written, but no fact table."""
    try:
        run_refresh(_FailingWorkspace(**vars(workspace)), export_dir, service, run_id)
    except InjectedLoadError as error:
        log.warning("run %s failed: %s", run_id, error)
    else:
        raise CargolensError("the refresh ended before the drill could interrupt it")


class _FailingDraft(Draft):
    def write(self, table: str, df: DataFrame) -> DataFrame:
        if table == FACT_TABLE:
            raise InjectedLoadError(
                f"stopped after writing {', '.join(sorted(self.schemas))}"
            )
        return super().write(table, df)


class _FailingDataset(Dataset):
    def rebuild(self) -> Draft:
        return _FailingDraft(**vars(super().rebuild()))


class _FailingWorkspace(Workspace):
    @property
    def warehouse(self) -> Dataset:
        original = super().warehouse
        return _FailingDataset(
            self.spark, original.path, self.dw, self.stamp, original.partitioning
        )
