"""Prepare the training dataset from the warehouse.

A release contains the class-balanced CSV `export` for external tools, the one-hot `vocabulary`,
and `training_rows`. Training reads only `training_rows`, which has no synthetic rows, so that it
can split before oversampling.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_csv,
    inline,
    struct,
    to_csv,
)
from pyspark.sql.types import ArrayType

from cargolens.operators import encoding, features
from cargolens.operators.features import (
    BASE_FEATURES,
    CATEGORY_FEATURES,
    NUMERIC_FEATURES,
    TARGET,
)
from cargolens.operators.ordering import add_row_numbers
from cargolens.operators.sampling import ClassSizes, generate_smote_samples
from cargolens.operators.star import StarSchema
from cargolens.plans.workspace import Workspace
from cargolens.schemas import BIGINT, BOOLEAN, DOUBLE, INT, TEXT, build_schema
from cargolens.session import run_concurrently
from cargolens.sources import csv_tables
from cargolens.sources.datasets import Release
from cargolens.sources.scratch import materialize

log = logging.getLogger(__name__)

TRAINING_TABLE = "training_rows"

# The export's leading columns. One 0/1 column per indicator follows.
EXPORT_TYPES = {
    "dataset_row": BIGINT,
    "row_id": BIGINT,
    "synthetic": BOOLEAN,
    TARGET: INT,
    **dict.fromkeys(NUMERIC_FEATURES, DOUBLE),
}
COMPACT_EXPORT_SCHEMA = build_schema(**EXPORT_TYPES, indicators=ArrayType(TEXT))


def prepare_dataset(workspace: Workspace, star: StarSchema) -> Release | None:
    """Rebuild the training dataset. If no shipment has a usable label, nothing is published."""
    features_df = materialize(
        features.build_modelling_features(features.build_modelling_extract(star))
    )
    class_sizes = ClassSizes.of(features_df)
    unlabelled_count = star.fact.count() - class_sizes.total
    log.info("%d rows were dropped for their label", unlabelled_count)
    if not class_sizes.total:
        log.warning("no labelled row remains, so no dataset is written")
        return None
    delay_rate = class_sizes.delayed / class_sizes.total
    log.info("%.2f%% delayed, %.2f%% on time", 100 * delay_rate, 100 * (1 - delay_rate))

    draft = workspace.training_data.rebuild()
    base_features_df = features.encode_shipping_modes(features_df).select(
        "row_id", TARGET, *BASE_FEATURES
    )
    vocabulary_df, _ = run_concurrently(
        workspace.spark,
        [
            lambda: draft.write("vocabulary", _build_vocabulary(features_df)),
            lambda: draft.write(TRAINING_TABLE, base_features_df),
        ],
    )
    indicator_names = encoding.get_indicator_names(vocabulary_df)
    encoded_df = encoding.encode_positions(
        features_df, CATEGORY_FEATURES, vocabulary_df
    )
    balanced_df = _balance_classes(encoded_df, len(indicator_names), class_sizes.total)
    one_hot_csv = encoding.encode_one_hot_csv("positions", len(indicator_names))
    lines_df = balanced_df.select(
        concat(to_csv(struct(*EXPORT_TYPES)), one_hot_csv).alias("line")
    )
    csv_tables.write_lines(
        lines_df, draft.reserve("export"), [*EXPORT_TYPES, *indicator_names]
    )
    return draft.publish(unlabelled_rows=unlabelled_count, delayed_share=delay_rate)


def read_export(release: Release) -> DataFrame:
    """Read the CSV export, decoding its one-hot columns into the `indicators` array."""
    indicator_names = encoding.get_indicator_names(release.read("vocabulary"))
    export_dir = release.location("export")
    header = [*EXPORT_TYPES, *indicator_names]
    lines_df = csv_tables.read_lines(release.dataset.spark, export_dir, header)
    one_hot_length = 2 * len(indicator_names)
    leading_csv = expr(f"left(line, length(line) - {one_hot_length})")
    return lines_df.select(
        inline(
            array(from_csv(leading_csv, build_schema(**EXPORT_TYPES).simpleString()))
        ),
        encoding.decode_one_hot_csv(
            f"right(line, {one_hot_length})", indicator_names
        ).alias("indicators"),
    )


def _build_vocabulary(df: DataFrame) -> DataFrame:
    return encoding.with_positions(encoding.fit_vocabulary(df, CATEGORY_FEATURES))


def _balance_classes(
    encoded_df: DataFrame, num_indicators: int, num_real_rows: int
) -> DataFrame:
    """Oversample with SMOTE, numbering real rows in `row_id` order and then synthetic rows."""
    cast_exprs = [f"double({name}) AS {name}" for name in NUMERIC_FEATURES]
    examples_df = encoded_df.selectExpr("row_id", TARGET, *cast_exprs, "positions")
    real_df = add_row_numbers(examples_df, ["row_id"], "dataset_row")
    category_codes = [
        col("positions")[i] / max(1, num_indicators)
        for i in range(len(CATEGORY_FEATURES))
    ]
    samples_df = generate_smote_samples(
        real_df.drop("dataset_row"),
        [*NUMERIC_FEATURES, *category_codes],
        NUMERIC_FEATURES,
        codes=len(category_codes),
    )
    row_number = (col("sample_no") + num_real_rows).alias("dataset_row")
    synthetic_df = samples_df.select(row_number, TARGET, *NUMERIC_FEATURES, "positions")
    balanced_df = real_df.unionByName(synthetic_df, allowMissingColumns=True)
    return balanced_df.withColumn("synthetic", col("row_id").isNull())
