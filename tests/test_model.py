"""Tests for the delay model's performance on held-out data and the invariants of its outputs."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from cargolens.errors import MissingDataError
from cargolens.operators import encoding, features, validation
from cargolens.operators.evaluation import classification_metrics
from cargolens.operators.features import MODEL_FEATURES, SHIPPING_MODES
from cargolens.operators.model import QUICK_SETTINGS, TrainingSet, fit_delay_model
from cargolens.operators.validation import (
    QUICK_SEARCH,
    SEARCH_SPACE,
    RandomSearchConfig,
)
from cargolens.plans import training
from cargolens.plans.dataset import TRAINING_TABLE
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.schemas import BIGINT, SCORING_REQUESTS, TEXT, build_schema
from cargolens.session import create_small_dataframe
from cargolens.sources.models import load_model, load_report, save_model
from cargolens.streaming import scoring
from cargolens.streaming.replay import replay
from tests.builders import collect_by_key, make_dataframe, make_request
from tests.comparison import assert_same_rows, pairwise_auc

MODES = list(features.MODE_FEATURES)


def mode_baseline_auc(train, test):
    """Return the ROC AUC of a baseline that predicts each shipping mode's training delay rate."""
    rates = train.groupby(MODES).is_delayed.mean().rename("rate")
    return pairwise_auc(test.join(rates, on=MODES).rate, test.is_delayed)


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return inputs.fit_model(spark, small_dir)


@pytest.fixture(scope="module")
def scored(fitted):
    """Return the scored training and test sets as pandas DataFrames."""
    model, split_df = fitted
    scored_pdf = model.score(split_df).toPandas()
    return (
        scored_pdf[scored_pdf.subset == "train"],
        scored_pdf[scored_pdf.subset == "test"],
    )


@pytest.fixture(scope="module")
def serving(spark, fitted):
    workspace = Workspace.temporary(spark)
    save_model(workspace.model, fitted[0])
    return workspace


def test_holdout_auc_is_no_worse_than_shipping_mode_baseline(scored):
    train, test = scored
    auc = pairwise_auc(test.p_delayed, test.is_delayed)
    assert auc >= mode_baseline_auc(train, test) - 0.01
    assert test.p_delayed.between(0, 1).all()
    assert (test.predicted == (test.p_delayed > 0.5)).all()


def test_model_is_independent_of_partitioning_and_test_labels(fitted):
    model, split_df = fitted
    flipped_label = expr("if(subset = 'test', 1 - is_delayed, is_delayed)")
    modified_df = split_df.withColumn("is_delayed", flipped_label).repartition(5)
    refit_model = fit_delay_model(
        validation.get_training_rows(modified_df), QUICK_SETTINGS
    )
    assert_same_rows(
        *[m.score(split_df).select("row_id", "p_delayed") for m in (model, refit_model)]
    )


def test_saved_model_produces_identical_predictions(fitted, serving):
    model, split_df = fitted
    loaded = load_model(serving.model)
    assert (loaded.features, loaded.settings) == (MODEL_FEATURES, QUICK_SETTINGS)
    before, after = [
        collect_by_key(m.score(split_df), "row_id", "p_delayed")
        for m in (model, loaded)
    ]
    assert before == after


def test_failed_training_reports_missing_features_and_keeps_current_model(
    fitted, serving
):
    stored_df = serving.training_data.store(
        TRAINING_TABLE, fitted[1].drop("sales", "order_day")
    )
    with pytest.raises(MissingDataError, match="order_day, sales"):
        training.train(serving, QUICK_SEARCH)
    assert serving.model.current().number == serving.training_data.current().number == 1
    assert (
        serving.training_data.read(TRAINING_TABLE).count()
        == stored_df.count()
        == fitted[1].count()
    )


def test_candidates_sharing_a_fit_match_independently_fitted_models(fitted):
    train_df = validation.get_training_rows(fitted[1])
    search = RandomSearchConfig(
        {"trees": (1, 4), "max_depth": (2,), "learning_rate": (0.5,)}, folds=1
    )
    trials = validation.cross_validate(train_df, search)
    for trial in trials:
        model = fit_delay_model(train_df.where("fold != 0"), trial.settings)
        outcomes_df = model.outcomes(train_df.where("fold = 0"))
        assert trial.f1_by_fold == [
            classification_metrics(outcomes_df, by=[]).first().f1
        ]
    assert trials[0].f1_by_fold != trials[1].f1_by_fold


def test_max_rows_limits_training_set_size(fitted):
    assert TrainingSet.of(fitted[1], max_rows=1000).examples.count() == pytest.approx(
        1000, rel=0.1
    )


def test_training_and_scoring_raise_on_missing_inputs(spark, workspace, fitted):
    with pytest.raises(MissingDataError):
        training.train(workspace)
    with pytest.raises(MissingDataError):
        training.score_requests(workspace, make_dataframe(spark, SCORING_REQUESTS, []))
    with pytest.raises(MissingDataError):
        fit_delay_model(fitted[1].limit(0))


def test_loss_curve_ends_at_full_model_loss(fitted, scored):
    curve = validation.compute_loss_curve(*fitted).orderBy("round").collect()
    train, test = scored

    def compute_log_losses(pdf):
        return -np.log(np.where(pdf.is_delayed == 1, pdf.p_delayed, pdf.p_on_time))

    weights = 1 / train.groupby("is_delayed").row_id.transform("size")
    assert [row["round"] for row in curve] == list(range(1, QUICK_SETTINGS.trees + 1))
    assert curve[-1].train_loss == pytest.approx(
        np.average(compute_log_losses(train), weights=weights)
    )
    assert curve[-1].test_loss == pytest.approx(compute_log_losses(test).mean())
    assert curve[-1].train_loss < min(curve[0].train_loss, math.log(2))
    assert [row for row in curve if row.best] == [
        min(curve, key=lambda row: row.test_loss)
    ]


def test_random_search_candidates_are_distinct_and_reproducible():
    candidates = RandomSearchConfig().draw()
    assert (
        len(set(candidates)) == 50
        and candidates
        == RandomSearchConfig().draw()
        != RandomSearchConfig(seed=1).draw()
    )
    assert all(
        getattr(c, name) in SEARCH_SPACE[name]
        for c in candidates
        for name in SEARCH_SPACE
    )


def test_training_report_evaluates_held_out_test_set(workspace, fitted, scored):
    train, test = scored
    report = training.train_and_publish(workspace, fitted[1], QUICK_SEARCH)
    sections = report.sections
    num_delayed = test.is_delayed.sum()
    assert list(sections["rows"].values()) == [
        len(train),
        len(test),
        len(test) - num_delayed,
        num_delayed,
    ]
    assert sections["metrics"]["roc_auc"] >= mode_baseline_auc(train, test) - 0.03
    assert sum(sections["importance"].values()) == pytest.approx(1)

    predictions = (
        load_model(workspace.model)
        .score(validation.get_test_rows(fitted[1]))
        .toPandas()
    )
    assert (
        sections["confusion"]["tp"]
        == (predictions.is_delayed & predictions.predicted).sum()
    )
    auc = pairwise_auc(predictions.p_delayed, predictions.is_delayed)
    assert sections["metrics"]["roc_auc"] == pytest.approx(auc)
    assert f"{auc:.4f}" in load_report(workspace.model)
    assert report.table(workspace.spark).count() == 31


def test_open_shipments_get_same_scores_as_labelled_shipments(
    spark, small_dir, serving, scored
):
    _, test = scored
    cleaned_df = inputs.build_cleaned_shipments(spark, small_dir)
    num_unlabelled = cleaned_df.where("delivery_status_binary IS NULL").count()
    scored_df = training.score_open_shipments(serving, cleaned_df)
    assert scored_df.dropna(subset="p_delayed").count() == num_unlabelled

    all_open_df = cleaned_df.withColumn("delivery_status_binary", lit(None).cast("int"))
    scores = collect_by_key(
        training.score_open_shipments(serving, all_open_df), "row_id", "p_delayed"
    )
    assert [scores[row_id] for row_id in test.row_id] == list(test.p_delayed)


def test_batch_and_streaming_scoring_return_one_response_per_request(spark, serving):
    mode_requests = [
        make_request(i, shipping_mode=mode) for i, mode in enumerate(SHIPPING_MODES)
    ]
    edge_cases = [
        make_request(
            10, order_item_product_price=999.0, ship_date=datetime.date(2024, 1, 1)
        ),
        make_request(11, sales=0.5, discount_percent=None),
        make_request(
            12,
            shipping_mode="First Class",
            discount_percent=20.5,
            order_item_quantity=51,
        ),
    ]
    requests_df = make_dataframe(
        spark, SCORING_REQUESTS, (mode_requests + edge_cases) * 4
    )
    result_df = training.score_requests(serving, requests_df)
    responses = collect_by_key(result_df, "request_id")

    assert (
        responses[0].p_delayed == responses[10].p_delayed < 0.5 < responses[2].p_delayed
    )
    assert (
        responses[0].confidence == responses[0].p_on_time == 1 - responses[0].p_delayed
    )
    assert responses[0].actions == ["keep_settings", "monitor_metrics"]
    assert tuple(responses[11]) == (11, False, "sales", *[None] * 5)
    assert responses[12].actions[:2] == ["reduce_discount", "split_order"]
    assert_same_rows(
        scoring.answer_requests(serving, replay(requests_df)).catch_up(), result_df
    )


def test_request_shipping_mode_encoding_matches_training(spark):
    rows = [
        make_request(i, shipping_mode=mode) for i, mode in enumerate(SHIPPING_MODES)
    ]
    encoded_df = features.add_request_features(
        make_dataframe(spark, SCORING_REQUESTS, rows)
    )
    assert collect_by_key(encoded_df, "request_id", *MODES) == {
        0: (1, 0),
        1: (0, 1),
        2: (0, 0),
        3: (0, 0),
    }


def test_unseen_categories_set_no_indicator(spark):
    schema = build_schema(row_id=BIGINT, market=TEXT)
    train_df = create_small_dataframe(spark, enumerate(["b", "B", "a", None]), schema)
    vocabulary = encoding.fit_vocabulary(train_df, ["market"])
    assert encoding.get_indicator_names(vocabulary) == ["market_a", "market_b"]
    new_df = create_small_dataframe(spark, enumerate(["a", "B", "z", None]), schema)
    encoded = collect_by_key(
        encoding.encode(new_df, ["market"], vocabulary), "market", "indicators"
    )
    assert encoded == {"a": ["market_a"], "B": [], "z": [], None: []}
