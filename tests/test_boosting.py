"""Tests for round-based boosting, compared with MLlib's sequential gradient boosting."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import expr, lit

from cargolens.operators import boosting
from cargolens.operators.model import BoostingSettings, TrainingSet
from cargolens.sources.models import load_model, save_model
from cargolens.sources.scratch import get_checkpoint_dir
from tests.builders import collect_by_key

FEATURES = ("x", "y", "constant")
SETTINGS = BoostingSettings(
    trees=11, max_depth=2, learning_rate=0.03, feature_share=1.0, trees_per_round=4
)


@pytest.fixture(scope="module")
def rows(spark):
    grid = spark.range(900).selectExpr(
        "id row_id", "id % 30 x", "id div 30 y", "1 constant"
    )
    return grid.withColumn(
        "is_delayed", expr("int(x + y + pmod(hash(row_id), 8) > 38)")
    )


@pytest.fixture(scope="module")
def training_set(rows):
    return TrainingSet.of(rows, FEATURES)


@pytest.fixture(scope="module")
def model(training_set):
    return training_set.fit(SETTINGS)


def predict_delay_probabilities(model, rows):
    return collect_by_key(model.score(rows), "row_id", "p_delayed")


def test_single_tree_rounds_match_mllib_boosting(spark, training_set, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    get_checkpoint_dir(spark)
    classifier = GBTClassifier(
        featuresCol="_features",
        labelCol="is_delayed",
        weightCol="_weight",
        maxIter=4,
        maxDepth=2,
    )
    examples = training_set.examples
    losses = boosting.fit_in_rounds(classifier, examples, 1).evaluateEachIteration(
        examples
    )
    assert losses == pytest.approx(
        classifier.fit(examples).evaluateEachIteration(examples)
    )


def test_multi_tree_rounds_reach_similar_loss_to_single_tree_rounds(
    model, training_set, rows
):
    baseline_model = training_set.fit(replace(SETTINGS, trees_per_round=1))
    losses, baseline_losses = (
        m.log_losses(rows, lit(1.0)) for m in (model, baseline_model)
    )
    assert len(losses) == SETTINGS.trees and losses[-1] < 0.9 * losses[0]
    assert losses[-1] == pytest.approx(baseline_losses[-1], rel=0.05)


def test_fitting_fewer_trees_matches_truncated_model(model, training_set, rows):
    small_model = training_set.fit(replace(SETTINGS, trees=3))
    assert predict_delay_probabilities(
        small_model, rows
    ) == predict_delay_probabilities(model.first_trees(3), rows)


def test_saved_model_round_trips_and_importances_include_unused_features(
    model, rows, workspace
):
    save_model(workspace.model, model)
    loaded = load_model(workspace.model)
    assert loaded.settings == SETTINGS and predict_delay_probabilities(
        loaded, rows
    ) == predict_delay_probabilities(model, rows)
    assert loaded.importances()[-1] == ("constant", 0)
