"""Predefined queries that each apply one corpus operator to an entire input table."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    monotonically_increasing_id,
    sha2,
    transform,
)

from cargolens.llm import mixing, pii
from cargolens.llm.batches import sanitize_text
from cargolens.llm.bpe import Tokenizer, read_ranks
from cargolens.llm.fingerprints import BottomK
from cargolens.llm.jaccard_join import JaccardJoin
from cargolens.llm.language_id import fit_language_model
from cargolens.llm.sharding import fit_kd_tree, assign_slots
from cargolens.llm.successors import with_cyclic_lead
from cargolens.llm.tables import read_table, ensure_parallelism
from cargolens.llm.top_k import quantize, search_top_k
from cargolens.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from cargolens.operators.lookups import Lookup, join_lookups
from cargolens.sources.scratch import materialize

URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)


def statement(name: str) -> str:
    """Return a query's reference SQL, which runs in DuckDB on views named after the input tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes.

    The k-d tree splits on text size and checksum, so identical texts are co-located. Null text is
    treated as empty.
    """
    docs = read_table(spark, sf_dir, "documents").fillna({"text": ""})
    metadata = materialize(
        docs.selectExpr(
            "doc_id", "octet_length(text) + 1L size", "crc32(binary(text)) text_crc32"
        )
    )
    tree = fit_kd_tree(metadata, ["size", "text_crc32"], col("size"), shards=shards)
    return assign_slots(tree.assign(metadata)).selectExpr(
        *metadata.columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def tokenize_documents(
    spark: SparkSession, sf_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    round_trip = Tokenizer(spark, read_ranks(rank_file)).round_trip("text")
    tokenized = _read_documents(spark, sf_dir).select(
        "doc_id", round_trip.alias("trip")
    )
    return tokenized.selectExpr(
        "doc_id",
        "length(trip.ids) div 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at an 80% shingle Jaccard similarity threshold."""
    return JaccardJoin(_read_documents(spark, sf_dir)).components()


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document using source weights 1, 2, 3, 1, 2, 3, ..."""
    docs = materialize(
        read_table(spark, sf_dir, "documents").select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "source",
            mixing.word_count("text").alias("size"),
        )
    )
    sizes = mixing.compute_source_sizes(docs, col("size"))
    rates = mixing.compute_sampling_rates(sizes, mixing.assign_cyclic_weights(sizes))
    rates = mixing.with_best_draws(docs, rates, col("size"))
    sampled_sizes = (
        mixing.mix(docs, rates).groupBy("row_id").agg(F.sum("size").alias("taken"))
    )
    doc_stats = join_lookups(docs, Lookup(rates, ["source"])).join(
        sampled_sizes, "row_id", "left"
    )
    return doc_stats.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "rate",
    )


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. URLs that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.drop("url")


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint each document and compare it with an edited copy and with the next document.

    The edit replaces the last quarter of the text with the start of the next document by id.
    """
    bottom_k = BottomK()
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", sanitize_text("text").alias("text")
    )
    paired = with_cyclic_lead(docs, "doc_id", "text", "next").withColumn(
        "n_chars", length("text")
    )
    edited_text = expr(
        "left(text, n_chars - n_chars div 4) || left(next, n_chars div 4)"
    )
    sketches = paired.select(
        "doc_id",
        col("n_chars").cast("long"),
        sha2(edited_text, 256).alias("edited_sha256"),
        bottom_k.sketch("text").alias("own"),
        bottom_k.sketch(edited_text).alias("edited"),
        bottom_k.sketch("next").alias("next"),
    )
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        bottom_k.as_string("own").alias("fingerprint"),
        bottom_k.as_string("edited").alias("edited_fingerprint"),
        bottom_k.resemblance("own", "edited").alias("near_edited"),
        bottom_k.resemblance("own", "next").alias("near_next"),
        bottom_k.containment("own", "edited").alias("kept_by_edit"),
        bottom_k.distinct_count("own").alias("distinct_shingles"),
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = _read_documents(spark, sf_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = docs.withColumn("found", model.predict("text"))
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def detect_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans. Per-type counts and the digest skip `disguised` spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(condition: str) -> Column:
        return expr(f"bigint(size(filter(found, span -> {condition})))")

    docs = read_table(spark, sf_dir, "documents")
    return docs.withColumn("found", pii.detect_pii_spans("text")).select(
        "doc_id",
        *[
            count_spans(f"span.kind = '{k}' AND NOT span.disguised").alias(f"n_{k}")
            for k in pii.PII_TYPES
        ],
        sha2(format_spans(F.filter("found", lambda span: ~span.disguised)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
        count_spans("span.disguised").alias("n_disguised"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Return the top k other vectors by inner product for every 50th vector.

    Embeddings are quantized in steps of 1/256.
    """
    vectors = read_table(spark, sf_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize("embedding", 256))
    return search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, sf_dir, "documents"))
