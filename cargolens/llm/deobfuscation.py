"""Deobfuscate identifiers while tracking character offsets into the source text.

Three passes run in order, normalizing homoglyphs, spelled-out digits and obfuscated `@` and `.`.
Each pass records its edits, so a span of the deobfuscated text can be mapped back to the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Maps Cyrillic and Greek letters and some punctuation to the ASCII characters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "аеорсухѕіјԁһАВЕКМНОРСТХЅІЈ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–−。｡",
        "aeopcyxsijdhABEKMHOPCTXSIJ" "aikvopuABEZHIKMNOPTYX" "-----..",
        strict=True,
    )
)
# Any character except ASCII and accented Latin-1 letters, which are not treated as obfuscation.
_NON_STANDARD_CHAR = re.compile(r"[^\x00-\x7f\xc0-\xff]")

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    word: str(digit)
    for words in _DIGIT_WORDS
    for digit, word in enumerate(words.split())
}

_BRACKETED = r"[ ]{0,3}[\[({<][ ]?(?:%s)[ ]?[\])}>][ ]{0,3}"
_DOT = _BRACKETED % r"dot|\." + "| dot "
_DIGIT_WORD = rf"(?:{'|'.join(_WORD_TO_DIGIT)})(?![^\W\d])"
_GAP = rf"(?:{_DOT}|[ ().-]{{0,3}})"
_NUMBER = re.compile(
    rf"\b(?:plus )?(?:{_DIGIT_WORD}|[0-9]++)(?:{_GAP}(?:{_DIGIT_WORD}|[0-9]++)){{2,}}+",
    re.IGNORECASE,
)
_NUMBER_WORD = re.compile(
    rf"(plus) |({_DIGIT_WORD})(?:[ -](?={_DIGIT_WORD}))?", re.IGNORECASE
)

# A bare "at" is a common word, so match it only before a domain whose dot is also obfuscated.
_BARE_AT = rf" at (?=[a-z0-9.-]{{1,253}}+(?:{_DOT})[a-z0-9])| @ "
_SEPARATOR = re.compile(rf"({_BRACKETED % 'at|@'}|{_BARE_AT})|{_DOT}", re.IGNORECASE)

_ANY_DIGIT_WORD = f"(?:{'|'.join(_WORD_TO_DIGIT)})"
_TWO_DIGIT_WORDS = f"{_ANY_DIGIT_WORD}[ ().-]{{1,3}}{_ANY_DIGIT_WORD}"
# Deobfuscation is a no-op unless the text contains a digit, an `@` or a match of this pattern.
OBFUSCATION_HINT_PATTERN = (
    f"{_NON_STANDARD_CHAR.pattern}|(?i:{_DOT}|{_BRACKETED % 'at'}|{_TWO_DIGIT_WORDS})"
)


class Edit(NamedTuple):
    """A replacement of `text[start:end]` with `output`."""

    start: int
    end: int
    output: str


def find_homoglyph_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert homoglyphs to ASCII and remove invisible characters.

    Homoglyphs include full-width forms, styled characters and look-alikes from other scripts.
    """
    for match in _NON_STANDARD_CHAR.finditer(text):
        character = match[0]
        if character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        elif unicodedata.category(character) == "Cf":
            replacement = ""
        else:
            replacement = _HOMOGLYPHS.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield Edit(*match.span(), replacement)


def find_digit_word_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert digit words to digits and a leading "plus" to `+`.

    Only sequences of three or more digit words or digit groups are converted.
    """
    for number in _NUMBER.finditer(text):
        for word in _NUMBER_WORD.finditer(text, *number.span()):
            if replacement := "+" if word[1] else _WORD_TO_DIGIT.get(word[2].lower()):
                yield Edit(*word.span(), replacement)


def is_digit_word(text: str) -> bool:
    """Return whether the text is a single spelled-out digit, ignoring surrounding separators."""
    return text.strip(" ().-").lower() in _WORD_TO_DIGIT


def find_separator_edits(text: str) -> Iterator[Edit]:
    """Yield edits that replace forms such as `[at]`, `(.)` and ` dot ` with `@` or `.`."""
    if any(character in text for character in "[({<@") or " dot " in text.lower():
        for match in _SEPARATOR.finditer(text):
            yield Edit(*match.span(), "@" if match[1] else ".")


class _Rewrite:
    """The result of applying one pass's edits, with an offset mapping back to its input."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._edits, self._output_starts = list(edits), []
        parts, source_pos, output_pos = [], 0, 0
        for edit in self._edits:
            parts += [source[source_pos : edit.start], edit.output]
            self._output_starts.append(output_pos + edit.start - source_pos)
            source_pos = edit.end
            output_pos = self._output_starts[-1] + len(edit.output)
        self.text = "".join([*parts, source[source_pos:]])

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the output character at `position`."""
        index = bisect_right(self._output_starts, position) - 1
        if index < 0:
            return position, position + 1
        edit = self._edits[index]
        offset = position - self._output_starts[index] - len(edit.output)
        return (
            (edit.start, edit.end)
            if offset < 0
            else (edit.end + offset, edit.end + offset + 1)
        )


class DeobfuscatedText:
    """Deobfuscated text with an offset mapping back to the source."""

    def __init__(self, source: str):
        self.text, self._rewrites = source, []
        for find_edits in (
            find_homoglyph_edits,
            find_digit_word_edits,
            find_separator_edits,
        ):
            self._rewrites.append(_Rewrite(self.text, find_edits(self.text)))
            self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text to its span in the source."""
        for rewrite in reversed(self._rewrites):
            start = rewrite.origin(start)[0]
            end = rewrite.origin(end - 1)[1]
        return start, end
