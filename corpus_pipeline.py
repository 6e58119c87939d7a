"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the input
tables. All but the last preserve their input columns, including extra columns of any name. Every
stage processes the full text of each document, and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cargolens.llm import mixing, pii
from cargolens.llm.bpe import Tokenizer, read_ranks
from cargolens.llm.jaccard_join import JaccardJoin
from cargolens.llm.language_id import fit_language_model, filter_by_language
from cargolens.llm.tables import read_table, ensure_parallelism
from cargolens.sources.scratch import materialize


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in languages that appear among the labels.

    A document may mix those languages. Documents with null text or no letters are dropped.
    Unlabeled rows are filtered like any other, and duplicate rows get the same result. If no row
    has a label, the output is empty.
    """
    return filter_by_language(docs, fit_language_model(docs), allow_mixed=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Only one row is kept per id. Rows with a null id or no words are never treated as duplicates.
    """
    return JaccardJoin(docs).survivors()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII, plain or obfuscated, with placeholders such as `[EMAIL]`.

    All rows are kept, null text stays null, and `n_chars` is recomputed from the redacted text.
    """
    redacted_df = docs.withColumn("text", pii.redact("text"))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample so that per-source word counts match weights 1, 2, 3, 1, 2, 3, ...

    A null source sorts last, and null text counts as zero words. Upsampled copies keep their
    `doc_id`. Rows with the same id, null included, share the same random draw.
    """
    source_sizes = mixing.compute_source_sizes(docs, mixing.word_count("text"))
    return mixing.mix(
        docs,
        mixing.compute_sampling_rates(
            source_sizes, mixing.assign_cyclic_weights(source_sizes)
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, and whether they decode back to the original text.

    Null text yields no ids, and duplicate rows are each encoded. Extra columns are dropped.
    """
    encoded_df = docs.withColumn(
        "coded", Tokenizer(spark, read_ranks()).encode_checked("text")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.ids AS token_ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.is_lossless",
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to Parquet in shared storage."""
    docs = ensure_parallelism(read_table(spark, sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
