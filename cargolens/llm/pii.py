"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs in two passes, one on the raw text and one on the deobfuscated text. The second pass
also separates adjacent numbers. Its spans are mapped back, so all offsets are code point positions
in the original text. Detection is linear in the text length and needs no shuffle. A vectorised
regex prefilter skips texts that cannot contain PII.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from cargolens.llm.batches import apply_kernel, sanitize_text
from cargolens.llm.deobfuscation import (
    OBFUSCATION_HINT_PATTERN,
    DeobfuscatedText,
    is_digit_word,
)

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Common card number formats for major issuers: ungrouped, or grouped as 4-4-4-4 or 4-6-5.
_CARD_LAYOUT = re.compile(
    r"(?<![0-9])(?=((?:2[2-7]|[3-6][0-9])[0-9]{2}"
    r"(?:[0-9]{9,15}|([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5})))(?![0-9]))"
)
# The longest prefix that has a valid phone number length and ends before a space.
_PHONE_START = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?=[.)]? )")

_SPANS_SQL = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPANS_ARROW = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii_spans(text: Column | str) -> Column:
    """Return the `Span`s in the text, sorted by start offset and then in `PII_TYPES` order.

    For each type, the leftmost non-overlapping matches are validated, and invalid matches are
    discarded entirely. A span is `disguised` if only the second pass found it, because it was
    obfuscated or adjacent to another number. Such spans, and spans of different types, may overlap.
    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows each get
    their own spans, empty input produces empty output, and other columns are ignored.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _iter_text_spans(texts)], _SPANS_ARROW)

    return apply_kernel(kernel, sanitize_text(text), _SPANS_SQL)


def redact(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as `[EMAIL]`, preserving nulls and other text.

    Overlapping spans are merged and use the placeholder of the first span.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        masked = [
            _mask_spans(value, spans) if spans else value
            for value, spans in _iter_text_spans(texts)
        ]
        return pa.array(masked, pa.string())

    return apply_kernel(kernel, make_valid_utf8(text), "string")


def may_contain_pii(texts: pa.Array) -> list[bool | None]:
    """Return whether each text contains a digit, an `@`, or a possible obfuscation of either."""
    return pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
    ).to_pylist()


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text. See `detect_pii_spans` for the matching rules."""
    deobfuscated, spans = DeobfuscatedText(text), []
    embedded_matches = {
        "card": _find_embedded_cards(deobfuscated.text),
        "phone": _find_embedded_phones(deobfuscated.text),
    }
    for kind, detect in zip(
        PII_TYPES,
        (_find_emails, _find_ip_addresses, _find_cards, _find_phones),
        strict=True,
    ):
        raw_matches = list(detect(text))
        spans += [Span(kind, start, end, False) for start, end in raw_matches]
        deobfuscated_matches = (
            detect(deobfuscated.text) if deobfuscated.text != text else ()
        )
        for match in (*deobfuscated_matches, *embedded_matches.get(kind, ())):
            start, end = deobfuscated.source_span(*match)
            if not _is_redundant_span(raw_matches, text, start, end):
                spans.append(Span(kind, start, end, True))
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _is_redundant_span(
    raw_matches: Sequence[tuple[int, int]], text: str, start: int, end: int
) -> bool:
    """Return whether a span is within a raw match, or extends it only by a digit word like "one"."""
    index = bisect_left(raw_matches, (end,))
    if not index or raw_matches[index - 1][1] <= start:
        return False
    raw_start, raw_end = raw_matches[index - 1]
    extensions = text[start:raw_start], text[raw_end:end]
    return all(is_digit_word(part) for part in extensions if part)


def _iter_text_spans(texts: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
    for text, is_candidate in zip(texts.to_pylist(), may_contain_pii(texts)):
        yield text, find_spans(text) if is_candidate else []


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each `@`.

    Trying every word as a local part would take quadratic time.
    """
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_cards(text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in _CARD.finditer(text) if _is_card(match[0]))


def _find_phones(text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in _PHONE.finditer(text) if _is_phone(match[0]))


def _find_embedded_cards(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of card numbers inside longer digit sequences that are not valid cards."""
    for match in _CARD.finditer(text):
        if not _is_card(match[0]):
            candidates = _CARD_LAYOUT.finditer(text, *match.span())
            yield from (
                candidate.span(1) for candidate in candidates if _is_card(candidate[1])
            )


def _find_embedded_phones(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of phone numbers whose full match is too long because another number follows."""
    for match in _PHONE.finditer(text):
        if not _is_phone(match[0]) and (
            prefix := _PHONE_START.match(text, *match.span())
        ):
            yield prefix.span()


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)
    return 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
