import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from cargolens.llm import queries
from cargolens.llm.fingerprints import BottomK
from cargolens.llm.shingles import compute_shingle_sets
from cargolens.llm.successors import with_cyclic_lead
from tests.builders import collect_by_key
from tests.comparison import largest_partition_share
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, extract_shingles

WORDS = random_words(random.Random(6), 12_004)


def make_passage(start, end):
    """Build a text containing the shingles of `WORDS` from `start` to `end` (exclusive)."""
    return " ".join(WORDS[start : end + 4])


def collect_sketch_estimates(spark, bottom_k, pairs):
    pairs_df = corpus.with_extra_columns(
        corpus.table(spark, "a string, b string", pairs), "sketch"
    )
    sketches_df = pairs_df.select(
        *[bottom_k.sketch(column).alias(column) for column in "ab"]
    )
    metrics = bottom_k.resemblance("a", "b"), bottom_k.containment("a", "b")
    return sketches_df.select(*metrics, bottom_k.distinct_count("a")).collect()


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (a, b)
        for a in [*EDGE_CASE_TEXTS, make_passage(0, 100)]
        for b in [*EDGE_CASE_TEXTS, make_passage(40, 160)]
    ]
    shingle_sets = [(extract_shingles(a), extract_shingles(b)) for a, b in pairs]
    assert collect_sketch_estimates(spark, BottomK(), pairs) == [
        (
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
            len(a),
        )
        for a, b in shingle_sets
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (make_passage(0, 8000), make_passage(4000, 12_000)),
        (make_passage(0, 3000), make_passage(0, 12_000)),
    ]
    overlapping, subset = collect_sketch_estimates(spark, BottomK(k=1024), pairs)
    assert tuple(overlapping) == pytest.approx((1 / 3, 1 / 2, 8000), rel=0.12)
    assert tuple(subset) == pytest.approx((1 / 4, 1, 3000), rel=0.12) and subset[1] == 1


def test_merged_partial_sketches_equal_full_sketch(spark):
    bottom_k = BottomK(k=32)
    expected = compute_shingle_sets(pa.array([make_passage(0, 900)]))[0][:32].tolist()
    rows = [
        (None, make_passage(start, start + 100)) for start in range(0, 900, 100)
    ] * 2 + [("blank", None)]
    parts_df = corpus.table(spark, "hash string, text string", rows)
    merged_df = bottom_k.merge_by(parts_df, ["hash"], bottom_k.sketch("text"))
    assert collect_by_key(merged_df, "hash", "sketch") == {None: expected, "blank": []}

    halves_df = corpus.table(
        spark, "a string, b string", [(make_passage(0, 500), make_passage(400, 900))]
    )
    assert (
        halves_df.select(bottom_k.merge(*map(bottom_k.sketch, "ab"))).first()[0]
        == expected
    )


def test_cyclic_lead_crosses_range_partitions(spark, as_if_large):
    ids = [None, *sorted([*range(-200, 200), 7, 7]), 2**62, 2**62 + 1]
    values = [f"{i:04d}" for i in range(len(ids))]
    df = corpus.table(spark, "doc_id long, text string", zip(ids[::-1], values[::-1]))
    lead_df = with_cyclic_lead(
        corpus.with_extra_columns(df, "id range value"), "doc_id", "text", "next"
    )
    assert collect_by_key(lead_df, "text", "next") == dict(
        zip(values, values[1:] + values[:1])
    )
    assert largest_partition_share(lead_df.filter("next IS NOT NULL")) < 0.3


@pytest.mark.parametrize(
    "texts",
    [[*EDGE_CASE_TEXTS, make_passage(0, 60), make_passage(0, 60)], ["all alone"]],
)
def test_fingerprint_documents_compares_with_edited_and_next_text(
    spark, tmp_path, texts
):
    data_dir = corpus.write_tables(
        tmp_path, documents=[(3 * i, t) for i, t in enumerate(texts)]
    )
    rows = sorted(queries.fingerprint_documents(spark, data_dir).collect())
    filled_texts = [text or "" for text in texts]
    for row, text, next_text in zip(
        rows, filled_texts, filled_texts[1:] + filled_texts[:1], strict=True
    ):
        edited_text = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited_text.encode()).hexdigest()
        hashes = np.frombuffer(base64.b64decode(row.fingerprint, validate=True), ">i8")
        assert hashes.tolist() == compute_shingle_sets(pa.array([text]))[0].tolist()
        for similarity, other_text in (
            (row.near_edited, edited_text),
            (row.near_next, next_text),
        ):
            a = extract_shingles(text)
            b = extract_shingles(other_text)
            assert similarity == (len(a & b) / len(a | b) if a | b else 1)
