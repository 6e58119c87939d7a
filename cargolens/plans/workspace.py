"""Storage layout and catalog namespaces for job outputs."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import SparkSession

from cargolens.operators.star import FACT_TABLE
from cargolens.sources.catalog import Namespace
from cargolens.sources.datasets import Dataset, Partitioning
from cargolens.sources.files import Folder
from cargolens.sources.scratch import scratch_path

# Date-range reports can prune fact partitions by month, and late-arriving outcomes rewrite only
# the open-shipment partition of the cleaned table.
PARTITIONING = {
    FACT_TABLE: Partitioning("ship_month", "date_key div 100", sorted_by="date_key"),
    "cleaned": Partitioning("is_open", "delivery_status_binary IS NULL"),
}


@dataclass(frozen=True)
class Workspace:
    """A folder in shared storage that holds the staging layers, the warehouse and the model.

    Staging and warehouse tables are also registered in the catalog, in the databases
    `<catalog_prefix>staging` and `<catalog_prefix>dw`. If `backup_root` is set, every enrichment
    and every warehouse load also writes a Parquet backup there.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str = ""
    backup_root: str | None = None
    stamp: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def temporary(cls, spark: SparkSession, with_backup: bool = False) -> Self:
        """Create an empty workspace with a unique catalog prefix, kept until the application ends."""
        root = scratch_path(spark, "workspace")
        backup_root = scratch_path(spark, "backup") if with_backup else None
        return cls(spark, root, f"scratch_{uuid.uuid4().hex[:12]}_", backup_root)

    def dataset(self, path: str, namespace: Namespace | None = None) -> Dataset:
        return Dataset(
            self.spark, f"{self.root}/{path}", namespace, self.stamp, PARTITIONING
        )

    def backup(self, name: str) -> Dataset | None:
        """Return the backup dataset for 'enriched' or 'warehouse', or None if backups are disabled."""
        return (
            Dataset(self.spark, f"{self.backup_root}/{name}")
            if self.backup_root
            else None
        )

    def datasets(self, subfolder: str = ".") -> Iterator[Dataset]:
        """Yield every dataset that has a release, searching up to two levels below the root."""
        folder = Folder(self.spark, f"{self.root}/{subfolder}")
        for name in folder.names() if folder.exists() else ():
            dataset = self.dataset(f"{subfolder}/{name}")
            if dataset.latest():
                yield dataset
            elif subfolder == ".":
                yield from self.datasets(name)

    @property
    def staging(self) -> Namespace:
        return self._namespace("staging")

    @property
    def dw(self) -> Namespace:
        return self._namespace("dw")

    @property
    def raw(self) -> Dataset:
        return self.dataset("staging/raw", self.staging)

    @property
    def cleaned(self) -> Dataset:
        return self.dataset("staging/cleaned", self.staging)

    @property
    def quarantine(self) -> Dataset:
        return self.dataset("staging/quarantine", self.staging)

    @property
    def enriched(self) -> Dataset:
        return self.dataset("staging/enriched", self.staging)

    @property
    def weather_cache(self) -> Dataset:
        return self.dataset("staging/weather_cache")

    @property
    def warehouse(self) -> Dataset:
        return self.dataset("warehouse", self.dw)

    @property
    def kpi_cube(self) -> Dataset:
        return self.dataset("dashboard/kpi_cube", self.dw)

    @property
    def training_data(self) -> Dataset:
        return self.dataset("ml/dataset")

    @property
    def model(self) -> Dataset:
        return self.dataset("ml/model")

    @property
    def predictions(self) -> Dataset:
        return self.dataset("ml/predictions", self.dw)

    def _namespace(self, layer: str) -> Namespace:
        """Return the catalog namespace for a layer.

        Published tables are stored outside its folder, so dropping the database cannot delete them.
        """
        folder = Folder(self.spark, f"{self.root}/catalog/{layer}")
        return Namespace(self.spark, f"{self.catalog_prefix}{layer}", folder.path)
