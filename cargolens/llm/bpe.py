"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Long texts are split into chunks only where a match of the split pattern is guaranteed to end, so
encoding the chunks gives the same token ids as encoding the whole text. Decoding returns raw
bytes, because a token may end in the middle of a multi-byte character.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, transform

from cargolens.errors import ConfigurationError
from cargolens.llm.batches import (
    sanitize_text,
    to_list_array,
    to_numpy_arrays,
    apply_iterator_kernel,
)

# The pre-tokenization pattern that the 50k byte-level vocabularies were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 2**14
MAX_VOCABULARY_BYTES = 2**26

# No SPLIT_PATTERN match crosses from non-whitespace to whitespace, or from a word to punctuation.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from `path`, or from the default file in `TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("name a rank file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    entries = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """Executor-side BPE encoder and decoder, created once per task."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._piece_chars = chunk_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str) -> np.ndarray:
        chunks = split_at_safe_boundaries(text, self._piece_chars)
        return np.concatenate(
            [np.array(self._encode_piece(chunk), "<i4") for chunk in chunks]
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None

    def encode_column(self, texts: pa.Array) -> pa.Array:
        return to_list_array([self.encode(text) for text in texts.to_pylist()])

    def decode_column(self, ids: pa.Array) -> pa.Array:
        return pa.array(map(self.decode, to_numpy_arrays(ids)), pa.binary())

    def round_trip_column(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_column(texts)
        packed_ids = pa.array(
            [row_ids.tobytes() for row_ids in to_numpy_arrays(ids)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [packed_ids, self.decode_column(ids)], ["ids", "decoded"]
        )

    def checked_column(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_column(texts)
        is_lossless = pc.equal(self.decode_column(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "is_lossless"])

    def _encode_piece(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._piece_chars:
            return self._encoding(SPLIT_PATTERN).encode_ordinary(chunk)
        # Pre-tokenize here, since a very long run overflows the stack of tiktoken's regex engine.
        encode_unsplit = self._encoding(r"[\s\S]+").encode_ordinary
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [token_id for match in matches for token_id in encode_unsplit(match[0])]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


class Tokenizer:
    """Column expressions for BPE encoding and decoding. Each reads one column, with no shuffle.

    Null text is treated as empty and produces no ids. Encoding is deterministic, never truncates,
    and treats special token names as ordinary text. Each input row produces one value, including
    duplicates, so empty input gives empty output. Other columns are ignored regardless of name.
    The vocabulary is broadcast, so executors do not need the rank file.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        chunk_chars: int = CHUNK_CHARS,
    ):
        if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
            raise ConfigurationError(
                "the vocabulary is too large to send to every executor"
            )
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ConfigurationError(
                "a byte-level vocabulary needs a token for every byte"
            )
        self.first_free_id = max(ranks.values()) + 1
        broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
        self.make_codec: Callable[[], Codec] = lambda: Codec(
            broadcast_ranks.value, chunk_chars
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        return self._apply(Codec.encode_column, sanitize_text(text), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; an invalid id gives null."""
        int_ids = transform(
            ids, lambda token_id: coalesce(token_id.try_cast("int"), lit(-1))
        )
        return self._apply(Codec.decode_column, int_ids, "binary")

    def encode_checked(self, text: Column | str) -> Column:
        """Return the token `ids` and an `is_lossless` flag, true if they decode to the text."""
        result_type = "ids array<int>, is_lossless boolean"
        return self._apply(Codec.checked_column, sanitize_text(text), result_type)

    def round_trip(self, text: Column | str) -> Column:
        """Return the token `ids` as little-endian 32-bit integers, and their `decoded` bytes."""
        return self._apply(
            Codec.round_trip_column, sanitize_text(text), "ids binary, decoded binary"
        )

    def _apply(self, method: Callable, values: Column, result_type: str) -> Column:
        make_codec = self.make_codec
        return apply_iterator_kernel(
            lambda: partial(method, make_codec()), values, result_type
        )
