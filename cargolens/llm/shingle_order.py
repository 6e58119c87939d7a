"""Sort each document's shingles into a global order by ascending document frequency.

Frequencies are computed over the whole corpus. Shingles that occur in exactly the same documents
are interchangeable, so they sort together and are collapsed into one weighted *run*. A pair of
near-duplicates therefore has only a few runs, regardless of text length. Shingles unique to one
document sort first and are counted but not stored.

Each task processes one slice of documents at a time and emits each distinct shingle once, keyed by
its *cohort*: the documents in the slice that contain it. Even a shingle that occurs in a third of
the corpus adds only one entry per slice to its bucket. A set of documents is identified by the sum
of their hashed ids, which is additive across slices.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cargolens.llm.batches import slice_by_bytes
from cargolens.llm.shingles import find_run_starts, splitmix64, compute_shingle_sets
from cargolens.sources.scratch import materialize

TEXT_BYTES_PER_SLICE = 2**22
TEXT_BYTES_PER_BUCKET = 12 * 2**20

# Number of low bits in a rank that come from the sum of hashed document ids. The high bits hold
# the frequency band, with four bands per doubling.
_SIGNATURE_BITS = 55

# A cohort is keyed by the id of one member (the leader) and the sum of the others' hashed ids.
_COHORT = {"leader": pa.int64(), "others": pa.int64()}
_DOCUMENT = pa.struct(
    {"id": pa.int64(), "size": pa.int64(), "cohorts": pa.list_(pa.struct(_COHORT))}
)
# Per cohort: its key, its member count, and the length of its segment of the hash list.
_POSTINGS = _COHORT | {"members": pa.int32(), "length": pa.int32(), "hash": pa.int64()}
_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "document": _DOCUMENT,
        "postings": pa.struct(
            {name: pa.list_(dtype) for name, dtype in _POSTINGS.items()}
        ),
    }
)
_RUN = {"rank": pa.int64(), "anchor": pa.int64(), "weight": pa.int64()}
_RUNS_SCHEMA = pa.schema({"document": _DOCUMENT, "run": pa.struct(_COHORT | _RUN)})


def build_ordered_sets(texts: DataFrame, text_bytes: int, width: int) -> DataFrame:
    """Return each document's `id`, shingle set `size` and `runs` of shared shingles.

    `texts` must have a unique `id` and a `text` column. Runs are sorted by ascending `rank`. Each
    has a `weight` (its shingle count) and an `anchor` (the hashed id of one document containing
    it). `text_bytes` determines the number of buckets.
    """
    spark = texts.sparkSession
    min_buckets = math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET)
    buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
    num_partitions = min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Sort so that cohorts are deterministic across task retries.
    postings = texts.sortWithinPartitions("id").mapInArrow(
        partial(_emit_postings, width=width, buckets=buckets),
        from_arrow_schema(_POSTINGS_SCHEMA),
    )
    by_bucket = postings.repartitionById(num_partitions, "bucket").groupBy("bucket")
    bucket_results = materialize(
        by_bucket.applyInArrow(_count_shared_shingles, from_arrow_schema(_RUNS_SCHEMA))
    )

    partial_runs = (
        bucket_results.where("run IS NOT NULL")
        .select("run.*")
        .groupBy(*_COHORT, "rank", "anchor")
    )
    runs = partial_runs.agg(F.sum("weight").cast("int").alias("weight"))
    documents = bucket_results.where("document IS NOT NULL").select("document.*")
    members = documents.select("id", "size", inline_outer("cohorts"))
    # Documents without words have no cohort. Use their own id as leader to avoid join key skew.
    doc_runs = members.withColumn("leader", coalesce("leader", "id")).join(
        runs, [*_COHORT], "left"
    )
    run = when(col("rank").isNotNull(), struct(*_RUN))
    return doc_runs.groupBy("id", "size").agg(
        sort_array(collect_list(run)).alias("runs")
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], TEXT_BYTES_PER_SLICE):
            ids, shingle_sets = batch["id"][chunk].to_numpy(), compute_shingle_sets(
                batch["text"][chunk], width
            )
            order = np.argsort(splitmix64(ids))
            cohorts = _Cohorts(ids[order], [shingle_sets[i] for i in order])
            yield cohorts.documents(buckets)
            yield cohorts.postings(buckets)


class _Cohorts:
    """An inverted index from each distinct shingle in a slice to the documents containing it."""

    def __init__(self, ids: np.ndarray, shingle_sets: list[np.ndarray]):
        self.ids = ids
        self.sizes = np.array([len(hashes) for hashes in shingle_sets])
        hashes = np.concatenate(shingle_sets)
        order = np.argsort(hashes)
        hashes, doc_indices = (
            hashes[order],
            np.repeat(np.arange(len(ids)), self.sizes)[order],
        )
        starts = find_run_starts(hashes)
        doc_counts = np.diff(starts, append=len(hashes))

        signatures = pa.array(
            np.add.reduceat(splitmix64(ids)[doc_indices], starts)
        ).dictionary_encode()
        self.hashes = hashes[starts]
        self.cohort_of_hash = signatures.indices.to_numpy()
        representatives = np.zeros(len(signatures.dictionary), np.int64)
        representatives[self.cohort_of_hash] = np.arange(len(starts))
        self.leaders = ids[np.minimum.reduceat(doc_indices, starts)[representatives]]
        self.others = signatures.dictionary.to_numpy() - splitmix64(self.leaders)
        self.members = doc_counts[representatives]

        self.cohort_of_holder = np.repeat(np.arange(len(representatives)), self.members)
        offsets = starts[representatives] - (np.cumsum(self.members) - self.members)
        self.holders = doc_indices[
            np.arange(self.members.sum()) + offsets[self.cohort_of_holder]
        ]

    def documents(self, buckets: int) -> pa.RecordBatch:
        """Return one row per document with its cohorts. Bucket aggregation passes these through."""
        order = np.argsort(self.holders)
        cohorts = self.cohort_of_holder[order]
        cohort_keys = _to_struct_array(
            leader=self.leaders[cohorts], others=self.others[cohorts]
        )
        doc_cohorts = _to_list_array(
            cohort_keys, np.searchsorted(self.holders[order], np.arange(len(self.ids)))
        )
        documents = _to_struct_array(id=self.ids, size=self.sizes, cohorts=doc_cohorts)
        return _to_record_batch(
            _POSTINGS_SCHEMA, bucket=splitmix64(self.ids) % buckets, document=documents
        )

    def postings(self, buckets: int) -> pa.RecordBatch:
        """Return one row per bucket, with its shingle hashes grouped by cohort."""
        keys = self.hashes % buckets * len(self.leaders) + self.cohort_of_hash
        order = np.argsort(keys)
        group_starts = find_run_starts(keys[order])
        bucket, cohorts = np.divmod(keys[order[group_starts]], len(self.leaders))
        bucket_starts = find_run_starts(bucket)
        postings = _to_struct_array(
            leader=_to_list_array(self.leaders[cohorts], bucket_starts),
            others=_to_list_array(self.others[cohorts], bucket_starts),
            members=_to_list_array(self.members[cohorts], bucket_starts),
            length=_to_list_array(
                np.diff(group_starts, append=len(keys)), bucket_starts
            ),
            hash=_to_list_array(self.hashes[order], group_starts[bucket_starts]),
        )
        return _to_record_batch(
            _POSTINGS_SCHEMA, bucket=bucket[bucket_starts], postings=postings
        )


def _count_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Merge a bucket's postings and emit per-cohort runs for shingles in multiple documents."""
    postings = bucket["postings"].combine_chunks()
    leaders, others, member_counts, lengths, hashes = (
        list_array.flatten().to_numpy() for list_array in postings.flatten()
    )
    order = np.argsort(hashes)
    cohorts = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[order]
    starts = find_run_starts(hashes[order])
    posting_counts = np.diff(starts, append=len(order))
    doc_frequencies = np.add.reduceat(member_counts[cohorts], starts, dtype=np.int64)

    is_shared = doc_frequencies > 1
    cohorts = cohorts[np.repeat(is_shared, posting_counts)]
    posting_counts = posting_counts[is_shared]
    starts = np.cumsum(posting_counts) - posting_counts
    leader_hashes = splitmix64(leaders[cohorts])
    bands = (4 * np.log2(doc_frequencies[is_shared])).astype(np.int64)
    signatures = (
        np.add.reduceat(leader_hashes + others[cohorts], starts) % 2**_SIGNATURE_BITS
    )
    shingles = pa.table(
        {
            "leader": leaders[cohorts],
            "others": others[cohorts],
            "rank": np.repeat(bands << _SIGNATURE_BITS | signatures, posting_counts),
            "anchor": np.repeat(
                np.minimum.reduceat(leader_hashes, starts), posting_counts
            ),
        }
    )
    grouped = shingles.group_by(shingles.column_names, use_threads=False)
    runs = grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    )
    partial_runs = _to_struct_array(
        **{name: runs[name].to_numpy() for name in _COHORT | _RUN}
    )
    documents = _to_record_batch(
        _RUNS_SCHEMA, document=bucket["document"].drop_null().combine_chunks()
    )
    return pa.Table.from_batches(
        [documents, _to_record_batch(_RUNS_SCHEMA, run=partial_runs)]
    )


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(values: pa.Array | np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _to_record_batch(
    schema: pa.Schema, **filled: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the rest of `schema` with nulls."""
    num_rows = len(next(iter(filled.values())))
    columns = {
        field.name: filled.get(field.name, pa.nulls(num_rows, field.type))
        for field in schema
    }
    return pa.record_batch(columns).cast(schema)
