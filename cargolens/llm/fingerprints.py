"""Bottom-k sketches, which summarize a document by its k smallest shingle hashes.

The k smallest hashes of a union are among those of its inputs, so sketches merge exactly. They are
also a uniform sample of the union, which the estimators rely on (Broder 1997; Beyer et al. 2007).
Estimates are exact for sets of fewer than k shingles; otherwise the error is about 1 / sqrt(k).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    base64,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    lpad,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from cargolens.llm.batches import apply_kernel, sanitize_text, to_list_array
from cargolens.llm.columns import column
from cargolens.llm.shingles import SHINGLE_WORDS, compute_shingle_sets


@dataclass(frozen=True)
class BottomK:
    """Column expressions for bottom-k sketches, stored as ascending arrays of signed 64-bit hashes.

    Only `sketch` uses a Python UDF. Sketching is deterministic and never truncates text. Text that
    is null or has no words gives an empty sketch, which is similar only to other empty sketches.
    Each input row produces one sketch, including duplicates, so empty input gives empty output.
    Other columns are ignored.
    """

    k: int = 128
    shingle_words: int = SHINGLE_WORDS

    def sketch(self, text: Column | str) -> Column:
        """Compute the bottom-k sketch of the text."""
        k, shingle_words = self.k, self.shingle_words

        def sketch_batch(texts: pa.Array) -> pa.Array:
            return to_list_array(
                [hashes[:k] for hashes in compute_shingle_sets(texts, shingle_words)]
            )

        return apply_kernel(sketch_batch, sanitize_text(text), "array<long>")

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_by(
        self, df: DataFrame, keys: Sequence[str], sketch: Column | str
    ) -> DataFrame:
        """Group by `keys` and return one merged `sketch` per group, e.g. per book or source.

        Each task keeps a key's k smallest hashes before the shuffle, however many rows the key has.
        Null keys are grouped together, and a null sketch is treated as empty.
        """
        key = struct(*map(column, keys)).alias("key")
        hashes = df.select(key, explode_outer(sketch).alias("hash")).distinct()
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", rank).filter(col("place") <= self.k)
        merged = bottom_k.groupBy("key").agg(
            sort_array(collect_list("hash")).alias("sketch")
        )
        return merged.select("key.*", "sketch")

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their sketches."""
        sample = self._sample(array_union(left, right), left, right)
        return _size_ratio(array_intersect(left, right), sample, of_nothing=lit(1.0))

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of shingles in `query` that also appear in `reference`.

        Return null if `reference` is so much larger that its hash range covers no `query` hashes.
        """
        sample = self._sample(query, query, reference)
        return _size_ratio(
            array_intersect(query, reference), sample, when(size(query) == 0, 1.0)
        )

    def distinct_count(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles."""
        sampling_rate = self._horizon(sketch) / 2.0**64 + 0.5
        return coalesce(try_divide(lit(self.k - 1), sampling_rate), size(sketch))

    def as_string(self, sketch: Column | str) -> Column:
        """Serialize the sketch as a Base64 string of its big-endian hashes."""
        hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
        return replace(base64(unhex(array_join(hex_hashes, ""))), lit("\r\n"))

    def _horizon(self, sketch: Column | str) -> Column:
        """Return the sampling threshold (k-th smallest hash), or null with fewer than k hashes."""
        return get(sketch, self.k - 1)

    def _sample(
        self, hashes: Column | str, left: Column | str, right: Column | str
    ) -> Column:
        """Keep hashes within both sketches' thresholds, where set membership is known exactly."""
        threshold = least(self._horizon(left), self._horizon(right), lit(2**63 - 1))
        return F.filter(hashes, lambda value: value <= threshold)


def _size_ratio(intersection: Column, sample: Column, of_nothing: Column) -> Column:
    return coalesce(try_divide(size(intersection), size(sample)), of_nothing)
