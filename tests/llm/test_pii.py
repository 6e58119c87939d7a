"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargolens.llm import pii, queries
from cargolens.llm.deobfuscation import DeobfuscatedText
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(text):
    luhn_digits = "".join(
        str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = (
    "@|.|a|b.c|+|-| |(|0|1.|25|256|4111 1111|4111111111111111|+1 555|😀|one |[at]|１|​"
)


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS.split("|")), max_size=25).map("".join))
@settings(deadline=None, database=None, max_examples=3000)
def test_unobfuscated_spans_match_reference(text):
    spans = pii.find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@given(
    st.lists(st.sampled_from("a|AT|dot|Un|FÜNF|plus|é|ſ| | |.|-|(|)".split("|"))).map(
        "".join
    )
)
@settings(deadline=None, database=None, max_examples=2000)
def test_prefilter_never_skips_obfuscated_text(text):
    assert (
        pii.may_contain_pii(pa.array([text])) == [True]
        or DeobfuscatedText(text).text == text
    )


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "kim [at] example [dot] com"),
        ("email", "kim(AT)example.com"),
        ("email", "kim dot lee at mail dot example dot org"),
        ("email", "kim @ example{.}com"),
        ("email", "ｋｉｍ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "k​im@еxаmple.cоm"),
        ("email", "oﬃce [аt] example.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏 1111‑1111​1111"),
        ("phone", "plus one (555) five five five zero one zero zero"),
        ("phone", "+vier neun null drei null 5550100"),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    prefix = "😀 ﬁrst​, one two three; x [at] y: "
    suffix = ", and so on"
    expected_span = (kind, len(prefix), len(prefix + disguise), True)
    assert pii.find_spans(prefix + disguise + suffix) == [expected_span]
    assert pii.may_contain_pii(pa.array([disguise, "plain words"])) == [True, False]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com, or meet me at noon. Then at one.",
        "one or two of the three, nine to five; un deux trois",
        "version 1.2.3.456 of 4111 1111 1111 1112, plus two",
        "someone threefold ſix ſix ſix fİve",
    ],
)
def test_text_without_pii_has_no_spans(text):
    assert pii.find_spans(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "+1 (555) 555-0100 Un an après",
        "+1 555 555 0100. One day",
        "cero 4111111111111111",
    ],
)
def test_span_excludes_number_word_adjacent_to_complete_identifier(text):
    assert (
        [span[:3] for span in pii.find_spans(text)] == reference_pii_spans(text) != []
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "0", "@a", "a.", "+1 ", " ", "one ", " at a", "(", "１"]
)
def test_find_spans_runs_in_linear_time_on_repetitive_input(unit):
    start = time.process_time()
    pii.find_spans(unit * 200_000 + ".1.1.1 @")
    assert time.process_time() - start < 10


def test_redact_preserves_non_pii_text(spark):
    expected_by_text = {
        "to kim@example.com, kim [at] example [dot] com.": "to [EMAIL], [EMAIL].",
        "😀 +1 (555) 555-0100; 192.0.2.1; 4111-1111-1111-1111": "😀 [PHONE]; [IP]; [CARD]",
        "root@192.0.2.1 k​im@example.com": "[EMAIL] [EMAIL]",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs_df = corpus.with_extra_columns(
        documents(spark, [*expected_by_text] * 2), "spans kind"
    )
    redacted = collect_by_key(
        docs_df.withColumn("text", pii.redact("text")), "doc_id", "text"
    )
    assert redacted == dict(enumerate([*expected_by_text.values()] * 2))


def test_detect_pii_matches_reference_on_sample_and_edge_case_texts(
    spark, small_dir, tmp_path
):
    def serialize_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )

    def summarize_pii(text):
        spans = reference_pii_spans(text or "")
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PII_RULES
        ]
        # The sample has no obfuscated PII, but some card numbers are adjacent to another number.
        cards = [
            match
            for match in re.finditer(r"\b[0-9]{16}\b", text or "")
            if is_valid_card_number(match[0])
        ]
        extra_spans = {("card", *card.span()) for card in cards} - set(spans)
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        return (
            *counts,
            digest,
            serialize_spans([*spans, *extra_spans]),
            len(extra_spans),
        )

    texts = EDGE_CASE_TEXTS + [
        row["text"] for row in corpus.read_documents(small_dir).values()
    ]
    data_dir = corpus.write_tables(
        tmp_path, documents=[*enumerate(texts), (-1, "a[at]b.cd")]
    )
    obfuscated_row = (-1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "email:0:9", 1)
    expected = [(doc_id, *summarize_pii(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(queries.detect_pii(spark, data_dir), [*expected, obfuscated_row])


def test_redacts_adjacent_numeric_identifiers(spark):
    # These numbers are synthetic.
    expected_by_text = {
        "4111111111111111 5500000000000004": "[CARD] [CARD]",
        "order 7536784127813051 4111-1111-1111-1111": "order 7536784127813051 [CARD]",
        "3782 822463 10005 198.51.100.7": "[CARD] [IP]",
        # Including "192" yields a longer valid card number, whose span overlaps the IP address.
        "3782 822463 10005 192.0.2.1": "[CARD]",
        "+1 (826) 555-0181 4111111111111111": "[PHONE] [CARD]",
        "+44 20 7946 0958. 198.51.100.7": "[PHONE]. [IP]",
        "４111111111111111 5500000000000004": "[CARD] [CARD]",
    }
    non_pii_texts = [
        " ".join(map(str, range(1900, 2100))),
        "+1234567890123456789 0",
        "4" * 40,
    ]
    docs_df = corpus.documents(spark, [*expected_by_text, *non_pii_texts])
    actual = [text for (text,) in docs_df.select(pii.redact("text")).collect()]
    assert actual == [*expected_by_text.values(), *non_pii_texts]
