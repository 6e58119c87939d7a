"""Save and load the delay model as a dataset, so that it can be replaced atomically."""

from dataclasses import asdict

from pyspark.ml.classification import GBTClassificationModel

from cargolens.operators.model import BoostingSettings, DelayModel
from cargolens.sources.datasets import Dataset
from cargolens.sources.files import Folder

REPORT_FILE = "report.txt"


def save_model(dataset: Dataset, model: DelayModel, report: str | None = None) -> None:
    """Publish the model with its feature order, its settings and optionally a text report."""
    draft = dataset.rebuild()
    model.ensemble.write().session(dataset.spark).save(draft.reserve("ensemble"))
    if report:
        Folder(dataset.spark, draft.reserve("report")).create_text(REPORT_FILE, report)
    draft.publish(features=list(model.features), settings=asdict(model.settings))


def load_model(dataset: Dataset) -> DelayModel:
    """Load the current model. Raises `MissingDataError` if none has been published."""
    release = dataset.current()
    reader = GBTClassificationModel.read().session(dataset.spark)
    return DelayModel(
        ensemble=reader.load(release.location("ensemble")),
        features=tuple(release.notes["features"]),
        settings=BoostingSettings(**release.notes["settings"]),
    )


def load_report(dataset: Dataset) -> str:
    """Load the text report saved with the current model."""
    return Folder(dataset.spark, dataset.current().location("report")).read_text(
        REPORT_FILE
    )
