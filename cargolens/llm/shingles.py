"""Vectorised hashing of shingles (word n-grams) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective 64-bit hash with good avalanche properties."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as int64 hashes in ascending order.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than `width` words
    produces one shingle, and a text without words produces none.
    """
    hashes, text_indices = _hash_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))

    # Zero-pad each text to complete short shingles and prevent shingles from spanning two texts.
    padded = np.zeros(len(hashes) + width * (len(texts) + 1), np.int64)
    padded[np.arange(len(hashes)) + width * text_indices] = hashes
    multipliers = splitmix64(np.arange(width)) | 1
    shingles = splitmix64(
        sum(padded[i : i - width] * multipliers[i] for i in range(width))
    )

    shingle_sets = []
    for start, next_start in pairwise([0, *np.cumsum(word_counts + width).tolist()]):
        num_words = next_start - start - width
        sorted_hashes = np.sort(
            shingles[start : start + max(num_words - width + 1, min(num_words, 1))]
        )
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the index of the text it belongs to."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), "u8"
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    hashes = vocab_hashes.view(np.int64)[encoded.indices.to_numpy()[is_word]]
    return hashes, pc.list_parent_indices(word_lists).to_numpy()[is_word]
