import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from cargolens.errors import ConfigurationError, ConflictError
from cargolens.llm import queries
from cargolens.llm.bpe import (
    SPLIT_PATTERN,
    Codec,
    Tokenizer,
    read_ranks,
    split_at_safe_boundaries,
)
from cargolens.llm.token_files import (
    TokenFormat,
    count_tokens,
    select_token_format,
    write_token_files,
)
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows, physical_plan
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def encode_whole(ranks):
    vocabulary = {"mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, **vocabulary
    ).encode_ordinary


def test_chunking_at_safe_boundaries_preserves_token_ids(ranks, encode_whole):
    codecs = [Codec(ranks, chunk_chars) for chunk_chars in (1, 4)]

    @given(st.text("ab sltre'_.!19²\n\t\r\x1c\x85 é́語。😀", max_size=40))
    @settings(deadline=None, database=None, max_examples=1500)
    def assert_matches_reference(text):
        assert all(
            codec.encode(text).tolist() == encode_whole(text) for codec in codecs
        )

    assert_matches_reference()


def test_text_without_spaces_is_chunked():
    assert max(map(len, split_at_safe_boundaries("語語語。" * 1000, 100))) <= 104


@pytest.mark.parametrize("unit", [" ", "a", "\n", "7", "語"])
def test_round_trips_over_a_million_repeated_characters(ranks, unit):
    codec = Codec(ranks, 2**14)
    text = "start " + unit * 1_100_000 + "x end"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_round_trips_edge_case_texts(spark, ranks, encode_whole):
    tokenizer = Tokenizer(spark, ranks)
    texts = EDGE_CASE_TEXTS * 2
    docs_df = corpus.with_extra_columns(documents(spark, texts), "ids decoded")
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    result_df = encoded_df.select("doc_id", "ids", tokenizer.decode("ids"))
    expected_docs = enumerate(text or "" for text in texts)
    assert_same_rows(
        result_df,
        [(doc_id, encode_whole(text), text.encode()) for doc_id, text in expected_docs],
    )


def test_encodes_two_columns_in_one_select(spark, ranks, encode_whole):
    df = corpus.table(spark, "prompt string, answer string", [("one", "and two")])
    encoded = df.select(*map(Tokenizer(spark, ranks).encode, df.columns)).first()
    assert encoded == (encode_whole("one"), encode_whole("and two"))


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, ranks):
    rows = enumerate([[ranks[b"\xe8"]], None, [], [10**6], [-1], [None], [2**40]])
    ids_df = corpus.table(spark, "id int, ids array<long>", rows)
    decoded = collect_by_key(
        ids_df.withColumn("bytes", Tokenizer(spark, ranks).decode("ids")), "id", "bytes"
    )
    assert decoded == dict(enumerate([b"\xe8", b"", b"", None, None, None, None]))


def test_invalid_utf8_bytes_are_replaced(spark, ranks):
    round_trip_col = Tokenizer(spark, ranks).round_trip(expr("string(X'61FF62')"))
    assert spark.range(1).select(round_trip_col["decoded"]).first()[0] == "a�b".encode()


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ConfigurationError):
        Tokenizer(spark, {b"a": 0})


def test_tokenize_documents_hashes_token_ids_and_bytes(spark, tmp_path, encode_whole):
    def summarize_encoding(text):
        ids = np.array(encode_whole(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    data_dir = corpus.write_tables(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
    result_df = queries.tokenize_documents(spark, data_dir)
    plan = physical_plan(result_df)
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan
    assert_same_rows(
        result_df,
        [
            (doc_id, *summarize_encoding(text or ""))
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )


@pytest.mark.parametrize("block_tokens, width", [(1, 2), (3, 4), (1000, 2)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, block_tokens, width
):
    token_format = TokenFormat(0x0101, width)
    token_dir = tmp_path / "100% tokens"
    separator = token_format.separator
    files = {
        "a.bin": [
            separator,
            separator,
            0x0100,
            0x0001,
            separator,
            *range(10),
            separator,
            7,
        ],
        "sub/a.bin": [1, 2, separator],
        "open.bin": [5] * 7,
        "empty.bin": [],
    }
    (token_dir / "sub").mkdir(parents=True)
    for name, tokens in files.items():
        np.array(tokens, token_format.dtype).tofile(token_dir / name)
    expected = [
        ("a.bin", 0, 0, 0, True),
        ("a.bin", 1, 1, 0, True),
        ("a.bin", 2, 2, 2, True),
        ("a.bin", 3, 5, 10, True),
        ("a.bin", 4, 16, 1, False),
        ("sub/a.bin", 0, 0, 2, True),
        ("open.bin", 0, 0, 7, False),
    ]
    assert_same_rows(
        count_tokens(spark, str(token_dir), token_format, block_tokens), expected
    )


def test_count_tokens_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="middle of a token id"):
        count_tokens(spark, str(tmp_path), TokenFormat(0))


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
def test_written_token_files_preserve_token_counts(
    spark, tmp_path, ranks, encode_whole, texts
):
    tokenizer = Tokenizer(spark, ranks)
    token_dir = str(tmp_path / "token files")
    docs_df = corpus.with_extra_columns(documents(spark, texts), "file ordinal")
    locations_df = write_token_files(docs_df, tokenizer, token_dir)
    counts_df = count_tokens(
        spark, token_dir, select_token_format(tokenizer), block_tokens=4096
    )
    actual = collect_by_key(
        locations_df.join(counts_df, ["file", "ordinal"], "full"), "doc_id", "n_tokens"
    )
    assert actual == {
        doc_id: len(encode_whole(text or "")) for doc_id, text in enumerate(texts)
    }
    with pytest.raises(ConflictError):
        write_token_files(docs_df, tokenizer, token_dir)
