import pytest

import corpus_pipeline
from cargolens.llm import queries
from cargolens.llm.bpe import CHUNK_CHARS, Codec, read_ranks
from cargolens.llm.tables import read_table
from cargolens.sources.scratch import materialize
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows
from tests.llm import corpus


def test_each_stage_produces_expected_output(spark, tiny_dir, tmp_path):
    sample_docs = corpus.read_documents(tiny_dir)
    longest_doc = max(sample_docs.values(), key=lambda row: len(row["text"]))
    words = longest_doc["text"].split()
    prefix = " ".join(word for word in words[:40] if word.isalpha())
    # The email address is synthetic.
    injected_texts = [
        None,
        "1234 !!!",
        " ".join(words[1:]),
        f"{prefix} kim [at] example [dot] com",
    ]
    rows = [(10_000 + i, text, None, None) for i, text in enumerate(injected_texts)]
    rows += [tuple(row.values()) for row in sample_docs.values()]
    data_dir = corpus.write_tables(tmp_path, documents=rows + rows[:10])

    docs_df = corpus.with_extra_columns(
        read_table(spark, data_dir, "documents"), "id size rate coded"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, [docs_df, *results.values()][-1], data_dir)
        )
    assert all(df.dtypes == docs_df.dtypes for df in list(results.values())[:-1])

    filtered_ids = {row.doc_id for row in results["language_id"].collect()}
    assert filtered_ids - sample_docs.keys() == {10_002, 10_003} and len(
        filtered_ids
    ) > 0.97 * len(sample_docs)
    deduplicated = collect_by_key(results["near_duplicates"], "doc_id", "text")
    assert longest_doc[
        "doc_id"
    ] in deduplicated and deduplicated.keys() - sample_docs.keys() == {10_003}
    assert len(set(deduplicated.values())) == len(deduplicated)
    redacted = collect_by_key(results["pii"], "doc_id", "text", "n_chars")
    assert redacted.keys() == deduplicated.keys()
    assert redacted[10_003] == (f"{prefix} [EMAIL]", len(prefix) + 8)

    mixed_ids = [row.doc_id for row in results["mix_sources"].collect()]
    assert set(mixed_ids) < redacted.keys() and len(set(mixed_ids)) < len(mixed_ids)
    codec = Codec(read_ranks(), CHUNK_CHARS)
    expected = [
        (doc_id, codec.encode(redacted[doc_id][0]).tolist(), True)
        for doc_id in mixed_ids
    ]
    assert_same_rows(
        results["tokenize"].select("doc_id", "token_ids", "is_lossless"), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.shard_documents,
        queries.tokenize_documents,
        queries.near_duplicate_groups,
        queries.mix_sources,
        queries.filter_urls,
        queries.fingerprint_documents,
        queries.identify_languages,
        queries.detect_pii,
        queries.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, corpus.write_tables(tmp_path)).collect() == []
