"""Feature engineering, sampling and dataset queries for the delay model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cargolens.operators import advice, encoding, features, sampling
from cargolens.operators.features import CATEGORY_FEATURES, MODEL_FEATURES, TARGET
from cargolens.operators.star import VirtualStar
from cargolens.plans import dataset, training, warehouse
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.session import create_small_dataframe
from cargolens.sources.scratch import materialize
from cargolens.sources.tables import read_table

_STATUS = "delivery_status_binary"


def ml_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with dimension attributes, unit ratios and their market's delay rate."""
    star = VirtualStar(inputs.build_enriched_shipments(spark, data_dir))
    measures = [*features.EXTRACT_MEASURES, _STATUS]
    return features.build_modelling_extract(
        star.stored(features.EXTRACT_ATTRIBUTES, measures)
    )


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled modelling rows with value, calendar and temperature features."""
    return features.build_modelling_features(ml_extract(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a category vocabulary for the labelled rows, then one-hot encode them."""
    star = VirtualStar(inputs.build_cleaned_shipments(spark, data_dir)).stored(
        CATEGORY_FEATURES, [_STATUS]
    )
    labelled_df = star.facts(*CATEGORY_FEATURES).filter(
        features.encode_delay_target(_STATUS).isNotNull()
    )
    categories_df = materialize(labelled_df.select("row_id", *CATEGORY_FEATURES))
    fitted_df = encoding.fit_vocabulary(categories_df, CATEGORY_FEATURES)
    vocabulary_df = Workspace.temporary(spark).training_data.store(
        "vocabulary", fitted_df
    )
    indicator_count = lit(vocabulary_df.count()).alias("indicator_count")
    return encoding.encode(categories_df, CATEGORY_FEATURES, vocabulary_df).select(
        "row_id", "indicators", indicator_count
    )


def prepare_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balanced training dataset and read it back from its CSV export."""
    workspace = inputs.create_loaded_workspace(
        inputs.build_enriched_shipments(spark, data_dir)
    )
    release = dataset.prepare_dataset(
        workspace, warehouse.read_star(workspace.warehouse)
    )
    if release is None:
        return create_small_dataframe(spark, [], dataset.COMPACT_EXPORT_SCHEMA)
    return dataset.read_export(release)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve model features, in order, and the target for every labelled shipment."""
    return inputs.build_labelled_features(spark, data_dir)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features for each what-if request, or its first validation error."""
    requests_df = advice.deduplicate_requests(
        read_table(spark, data_dir, "scoring_requests")
    )
    validated_df = features.add_request_features(requests_df)
    return validated_df.select("request_id", "valid", "problem", *MODEL_FEATURES)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and balancing weight for each target class."""
    return sampling.compute_class_balance(
        inputs.build_labelled_features(spark, data_dir)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to a stratified 70/30 train/test split with five folds."""
    labels_df = inputs.build_labelled_features(spark, data_dir).select("row_id", TARGET)
    return sampling.stratified_split(labels_df)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority class row."""
    features_df = materialize(inputs.build_labelled_features(spark, data_dir))
    return sampling.find_minority_neighbours(features_df, MODEL_FEATURES)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each minority class row, searching fewer cells."""
    features_df = materialize(inputs.build_labelled_features(spark, data_dir))
    return sampling.find_minority_neighbours(
        features_df, MODEL_FEATURES, slack=sampling.APPROX_SEARCH_TOLERANCE
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the SMOTE samples needed to balance the two classes of the feature matrix."""
    return training.generate_synthetic_examples(
        materialize(inputs.build_labelled_features(spark, data_dir))
    )
