import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargolens.llm import jaccard_join, shingle_order
from cargolens.llm.components import connected_components, local_connected_components
from cargolens.llm.jaccard_join import JaccardJoin
from cargolens.llm.set_trie import WeightedSets, SetTrie
from cargolens.llm.shingles import compute_shingle_sets
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    extract_shingles,
)


def brute_force_similar_pairs(sets, percent=80):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicate_texts():
    """Build a corpus for deduplication tests.

    Includes exact duplicates, two overlapping near-duplicate clusters, a revision chain
    and texts that share a footer.
    """
    rng = random.Random(1)
    base, footer, revision = (
        random_words(rng, 120),
        random_words(rng, 40),
        random_words(rng, 100),
    )
    variant = base[:100] + random_words(rng, 20)
    texts = [base] * 30 + [
        apply_random_edits(rng, base, rng.randrange(5)) for _ in range(70)
    ]
    texts += [apply_random_edits(rng, variant, rng.randrange(3)) for _ in range(30)]
    texts += [random_words(rng, rng.randrange(12)) + footer for _ in range(40)]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(12)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.text("aAbÄä \t\n\x0b\x1c ", max_size=30), min_size=1), st.integers(1, 5)
)
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes)
        for hashes in compute_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    raw = [extract_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


def make_weighted_sets(sets, unshared_weight):
    ranks = np.array([rank for members in sets for rank in sorted(members)])
    sizes = np.array([sum(members) + unshared_weight for members in sets])
    return WeightedSets(sizes, np.cumsum([0, *map(len, sets)]), ranks, weights=ranks)


SMALL_SETS = st.lists(st.sets(st.integers(1, 7), min_size=1), min_size=1, max_size=20)


@given(SMALL_SETS, SMALL_SETS, st.integers(0, 2), st.sampled_from([30, 50, 80, 100]))
@settings(deadline=None, database=None, max_examples=300)
def test_trie_search_matches_brute_force(
    indexed_sets, probe_sets, unshared_weight, percent
):
    hits = SetTrie(make_weighted_sets(indexed_sets, unshared_weight)).search(
        make_weighted_sets(probe_sets, 0), percent
    )
    actual = [
        (i, *hit) for i, probe_ids, overlaps in hits for hit in zip(probe_ids, overlaps)
    ]
    assert sorted(actual) == [
        (i, j, sum(a & b))
        for i, a in enumerate(indexed_sets)
        for j, b in enumerate(probe_sets)
        if 100 * sum(a & b) >= percent * (sum(a | b) + unshared_weight)
    ]


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
@settings(deadline=None, database=None)
def test_local_connected_components_matches_reference(edges):
    labels = dict(
        zip(*local_connected_components(*np.array(edges, np.int64).reshape(-1, 2).T))
    )
    assert [labels.get(node, node) for node in range(31)] == reference_component_labels(
        31, edges
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(2).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (71, 70),
        (71, 70),
    ]
    components_df = connected_components(
        corpus.table(spark, "high long, low long", edges)
    )
    assert collect_by_key(components_df, "high", "low") == dict.fromkeys(
        range(1, 60), 0
    ) | {71: 70}


@pytest.mark.parametrize("block_runs", [2**20, 2**12])
def test_jaccard_join_matches_brute_force(spark, monkeypatch, block_runs):
    monkeypatch.setattr(shingle_order, "TEXT_BYTES_PER_SLICE", 8000)
    monkeypatch.setattr(jaccard_join, "_COPIES_PER_STEP", 3)
    texts = make_near_duplicate_texts()
    sets = list(map(extract_shingles, texts))
    edges = brute_force_similar_pairs(sets)
    canonical_ids = [
        sets.index(members) if members else i for i, members in enumerate(sets)
    ]

    join = JaccardJoin(documents(spark, texts), block_runs=block_runs)
    ids = range(len(texts))
    sizes = list(map(len, sets))
    assert_same_rows(
        join.components(),
        zip(ids, sizes, reference_component_labels(len(texts), edges)),
    )
    assert_same_rows(join.membership(), zip(ids, sizes, canonical_ids))
    assert_same_rows(
        join.pairs(),
        [(*pair, edges[pair]) for pair in edges if {*pair} <= {*canonical_ids}],
    )


def test_similarity_threshold_is_inclusive(spark, as_if_large):
    words = random_words(random.Random(3), 104)
    other_words = random_words(random.Random(4), 104)
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    components_df = JaccardJoin(documents(spark, texts)).components()
    assert_same_rows(components_df, [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)])


def test_deduplication_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A  B"), (3, "z"), (3, "c")]
    rows += [(None, "a b"), (4, None), (5, "")]
    docs_df = corpus.table(spark, "doc_id long, text string", rows)
    docs_df = corpus.with_extra_columns(docs_df, "id size _rank")
    deduplicated_df = JaccardJoin(docs_df).survivors()
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "a b"), (3, "c"), (None, "a b"), (4, None), (5, "")]
    assert_same_rows(deduplicated_df, [(*row, *["extra"] * 5) for row in expected])


def test_near_duplicate_groups_matches_reference_sql(spark, small_dir):
    corpus.assert_query_matches_sql(spark, "near_duplicate_groups", small_dir)
