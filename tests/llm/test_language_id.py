import zlib

import numpy as np
import pyarrow as pa
import pytest

from cargolens.llm import gru, queries
from cargolens.llm.language_id import fit_language_model, filter_by_language
from cargolens.llm.tables import read_table
from tests.builders import collect_by_key
from tests.llm import corpus
from tests.llm.corpus import documents

# Two synthetic languages with the same alphabet, distinguishable only by character order.
UP, DOWN = "abc abcabc ", "cba cbacba "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (UP * 20, "up"),
        (DOWN * 20, "down"),
        (UP, None),
        (None, "none"),
        ("123", "digits"),
    ]
    train_df = corpus.table(spark, "text string, lang string", rows * 3)
    return fit_language_model(
        corpus.with_extra_columns(train_df, "draw excerpt place"), steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    weights = gru.Weights(
        *[param.astype(float) for param in gru.init_weights(3, 4, rng)]
    )
    windows = rng.integers(5, size=(7, 6))
    labels = rng.integers(4, size=6)
    mask = windows > 0

    def compute_loss(name, delta):
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        return -np.log(gru.predict_proba(perturbed, windows)[:, labels, range(6)])[
            mask
        ].mean()

    for name, gradient in (
        gru.compute_gradients(weights, windows, labels, mask)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_diff = compute_loss(name, step) - compute_loss(name, -step)
        assert loss_diff == pytest.approx(2 * (gradient * step).sum(), rel=1e-5)


def test_predict_handles_edge_case_texts(spark, model):
    texts = [None, "", "12 345 !? 😀", (UP * 5).upper(), DOWN * 5, DOWN * 5, "語"]
    predictions_df = documents(spark, texts).withColumn("found", model.predict("text"))
    langs, scores = zip(*[row.found for row in sorted(predictions_df.collect())])
    assert model.languages == ("down", "up") and langs[6] in model.languages
    assert langs[:6] == ("und", "und", "und", "up", "down", "down")
    assert scores[:3] == (0, 0, 0) and 0.9 < scores[4] == scores[5] <= 1


def test_long_text_is_scored_without_truncation(model):
    probabilities = model.probabilities(pa.array([UP * 10_000 + DOWN * 30_000]))
    assert probabilities[0].tolist() == pytest.approx([0.75, 0.25], abs=0.02)


def test_filter_returns_matching_rows_unchanged(spark, model):
    texts = [UP * 9, DOWN * 9, UP * 9 + DOWN * 9, None]
    docs_df = corpus.with_extra_columns(documents(spark, texts), "score")
    assert (
        filter_by_language(docs_df, model, min_score=0.8).collect()
        == docs_df.collect()[:2]
    )
    assert (
        filter_by_language(docs_df, model, ["up"], min_score=0.8).collect()
        == docs_df.collect()[:1]
    )


def test_allow_mixed_keeps_text_in_two_known_languages(spark, model):
    docs_df = documents(spark, [UP * 90 + DOWN * 90, UP * 9, "123", None])
    assert (
        filter_by_language(docs_df, model, min_score=0.8).collect()
        == docs_df.collect()[1:2]
    )
    filtered_df = filter_by_language(docs_df, model, min_score=0.8, allow_mixed=True)
    assert filtered_df.collect() == docs_df.collect()[:2]


@pytest.mark.parametrize("label, expected", [(None, ("und", 0.0)), ("up", ("up", 1.0))])
def test_fit_handles_fewer_than_two_languages(spark, label, expected):
    docs_df = corpus.table(spark, "text string, lang string", [(UP, label)])
    assert (
        docs_df.select(fit_language_model(docs_df).predict("text")).first()[0]
        == expected
    )


def test_fit_is_invariant_to_duplicates_and_partitioning(spark, tiny_dir):
    docs_df = read_table(spark, tiny_dir, "documents")
    expected, actual = (
        fit_language_model(df, sample_size=40, steps=2).weights
        for df in (docs_df, docs_df.union(docs_df).repartition(5))
    )
    assert all(map(np.array_equal, expected, actual))


def test_held_out_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    docs = corpus.read_documents(small_dir)
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    labels = {doc_id: row["lang"] for doc_id, row in docs.items()}
    rows = [
        (
            doc_id,
            docs[doc_id]["text"],
            "leak" if doc_id in held_out_ids else labels[doc_id],
        )
        for doc_id in docs
    ]
    data_dir = corpus.write_tables(tmp_path, documents=rows)
    predictions = collect_by_key(
        queries.identify_languages(spark, data_dir).filter("held_out"), "doc_id"
    )
    assert predictions.keys() == held_out_ids
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )
