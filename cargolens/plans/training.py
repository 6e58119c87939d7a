"""Daily model training, and scoring with the published model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cargolens.functions.draws import DEFAULT_SEED
from cargolens.operators import advice, evaluation, features, sampling, validation
from cargolens.operators.features import MODE_FEATURES, MODEL_FEATURES, TARGET
from cargolens.operators.model import BoostingSettings, DelayModel, fit_delay_model
from cargolens.operators.validation import RandomSearchConfig
from cargolens.plans.dataset import TRAINING_TABLE
from cargolens.plans.workspace import Workspace
from cargolens.schemas import DOUBLE, TEXT, build_schema
from cargolens.session import run_concurrently, create_small_dataframe
from cargolens.sources.models import load_model, save_model
from cargolens.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingReport:
    """Training results grouped by section: rows, params, confusion, metrics and importance."""

    sections: Mapping[str, Mapping[str, float | None]]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (section, name, None if value is None else float(value))
            for section, values in self.sections.items()
            for name, value in values.items()
        ]
        return create_small_dataframe(
            spark, rows, build_schema(section=TEXT, name=TEXT, value=DOUBLE)
        )

    def text(self) -> str:
        lines = ["Late-delivery model"]
        for section, values in self.sections.items():
            lines += ["", f"[{section}]"]
            lines += [
                f"{name:<28}{_format_value(value)}" for name, value in values.items()
            ]
        return "\n".join(lines) + "\n"


def train(
    workspace: Workspace, config: RandomSearchConfig = RandomSearchConfig()
) -> TrainingReport:
    """Train on the workspace's stored training dataset."""
    return train_and_publish(
        workspace, workspace.training_data.read(TRAINING_TABLE), config
    )


def train_and_publish(
    workspace: Workspace,
    df: DataFrame,
    config: RandomSearchConfig = RandomSearchConfig(),
) -> TrainingReport:
    """Split a DataFrame of the ten base features, then tune, oversample, refit, evaluate and publish.

    The test set is held out first and used only for evaluation. Tuning uses class weights instead
    of oversampling, so synthetic samples cannot leak validation data into the training folds.
    The published model is replaced only if every step succeeds.
    """
    features_df = features.feature_matrix(features.prepare_model_inputs(df))
    split_df = sampling.stratified_split(
        features_df, folds=config.folds, seed=config.seed
    )
    train_df = validation.get_training_rows(split_df)

    trials, balanced_df = run_concurrently(
        workspace.spark,
        [
            lambda: validation.cross_validate(train_df, config),
            lambda: _oversample(train_df.select(*features_df.columns), config.seed),
        ],
    )
    best_settings = validation.select_best_trial(trials).settings
    model = fit_delay_model(balanced_df, best_settings, max_rows=config.max_rows)
    report = _evaluate(model, split_df, config)
    save_model(workspace.model, model, report.text())
    return report


def split_and_fit(
    features_df: DataFrame, settings: BoostingSettings
) -> tuple[DelayModel, DataFrame]:
    """Fit a model on the training split with fixed hyperparameters. Return the model and split."""
    split_df = sampling.stratified_split(features_df, seed=settings.seed)
    return fit_delay_model(validation.get_training_rows(split_df), settings), split_df


def generate_synthetic_examples(
    features_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate SMOTE samples that balance a materialized feature matrix.

    Shipping mode features are copied rather than interpolated.
    """
    interpolated_columns = [
        name for name in MODEL_FEATURES if name not in MODE_FEATURES
    ]
    return sampling.generate_smote_samples(
        features_df, MODEL_FEATURES, interpolated_columns, seed=seed
    )


def score_requests(workspace: Workspace, requests_df: DataFrame) -> DataFrame:
    """Score what-if requests with the published model."""
    return advice.process_requests(requests_df, load_model(workspace.model))


def score_open_shipments(workspace: Workspace, cleaned: DataFrame) -> DataFrame:
    """Predict delay risk with the published model for shipments that have no outcome yet."""
    open_df = cleaned.filter(col("delivery_status_binary").isNull())
    scored_df = load_model(workspace.model).score(
        features.add_shipment_features(open_df)
    )
    return scored_df.select(
        "row_id",
        "order_id",
        "shipping_mode",
        "p_delayed",
        "p_on_time",
        "predicted",
        "confidence",
    )


def _oversample(features_df: DataFrame, seed: int) -> DataFrame:
    synthetic_df = generate_synthetic_examples(features_df, seed).withColumnRenamed(
        "sample_no", "row_id"
    )
    return features_df.unionByName(
        materialize(synthetic_df.select("row_id", TARGET, *MODEL_FEATURES))
    )


def _evaluate(
    model: DelayModel, split_df: DataFrame, config: RandomSearchConfig
) -> TrainingReport:
    scored_df = model.outcomes(validation.get_test_rows(split_df))
    outcomes_df = materialize(scored_df.select("score", "actual"))
    train_count, metrics, auc_row = run_concurrently(
        split_df.sparkSession,
        [
            validation.get_training_rows(split_df).count,
            evaluation.classification_metrics(outcomes_df, by=[]).first,
            evaluation.roc_auc(outcomes_df, by=[]).first,
        ],
    )
    return TrainingReport(
        {
            "rows": {
                "train": train_count,
                "test": metrics["row_count"],
                "test_0": metrics["tn"] + metrics["fp"],
                "test_1": metrics["fn"] + metrics["tp"],
            },
            "params": {
                "candidates": len(config.draw()),
                "folds": config.folds,
                **validation.get_reported_settings(model.settings),
            },
            "confusion": {cell: metrics[cell] for cell in evaluation.CONFUSION_CELLS},
            "metrics": {
                **{name: metrics[name] for name in ("accuracy", "f1", "rmse")},
                "roc_auc": auc_row["auc"],
            },
            "importance": dict(model.importances()),
        }
    )


def _format_value(value: float | None) -> str:
    if value is None:
        return "undefined"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
