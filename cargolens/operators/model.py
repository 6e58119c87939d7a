"""The late-delivery classifier: class-weighted gradient-boosted trees, fitted with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, when

from cargolens.errors import MissingDataError
from cargolens.functions.draws import DEFAULT_SEED, random_uniform
from cargolens.operators.boosting import fit_in_rounds
from cargolens.operators.evaluation import predicted_class
from cargolens.operators.features import MODEL_FEATURES, TARGET
from cargolens.operators.sampling import ClassSizes
from cargolens.sources.scratch import get_checkpoint_dir

# Each level of each tree is one Spark job, so small training sets are kept in few partitions.
_MIN_PARTITION_ROWS = 12_000
_MAX_PARTITION_ROWS = 1_000_000
_PREFERRED_PARTITIONS = 32
# For deeper trees, cache each row's node ID to avoid traversing from the root at every level.
_SHALLOW_DEPTH = 8


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    `subsample` is the fraction of rows per tree; `feature_share` is the fraction of features per
    split. Trees in the same round are fitted to the same gradients, in as many passes as a single
    tree. This suits low learning rates: `learning_rate * trees_per_round` should not exceed 0.5.
    """

    trees: int = 1000
    max_depth: int = 8
    learning_rate: float = 0.01
    subsample: float = 0.5
    feature_share: float = 0.3
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED
    trees_per_round: int = 1


# Trains in seconds. Intended for experiments and interactive use.
QUICK_SETTINGS = BoostingSettings(
    trees=8, max_depth=3, learning_rate=0.15, feature_share=1.0
)


@dataclass(frozen=True)
class DelayModel:
    """A fitted ensemble with its ordered feature names and training hyperparameters."""

    ensemble: GBTClassificationModel
    features: Sequence[str]
    settings: BoostingSettings

    def score(self, df: DataFrame) -> DataFrame:
        """Add both class probabilities, the predicted class and its `confidence`.

        All four columns are null if any feature is null. Supports streaming DataFrames.
        """
        scored_df = self.ensemble.transform(_assemble_features(df, self.features))
        has_all_features = expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in self.features)
        )
        probability = when(has_all_features, vector_to_array("_probability")[1])
        p_delayed = col("p_delayed")
        return scored_df.select(
            *df.columns, probability.alias("p_delayed")
        ).withColumns(
            {
                "p_on_time": 1 - p_delayed,
                "predicted": predicted_class(p_delayed),
                "confidence": greatest(p_delayed, 1 - p_delayed),
            }
        )

    def first_trees(self, num_trees: int) -> "DelayModel":
        """Return the model truncated to `num_trees` trees, as if training had stopped there."""
        if num_trees == self.settings.trees:
            return self
        jvm = SparkSession.active()._jvm
        jmodel = self.ensemble._java_obj
        copy_of = jvm.scala.Array.copyOf
        truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            jmodel.uid(),
            copy_of(jmodel.trees(), num_trees),
            copy_of(jmodel.treeWeights(), num_trees),
        )
        ensemble = _set_model_columns(
            GBTClassificationModel(truncated)._resetUid(jmodel.uid())
        )
        return DelayModel(
            ensemble, self.features, replace(self.settings, trees=num_trees)
        )

    def outcomes(self, labelled_df: DataFrame) -> DataFrame:
        """Score labelled rows and rename the columns for the evaluation operators."""
        return self.score(labelled_df).withColumnsRenamed(
            {"p_delayed": "score", TARGET: "actual"}
        )

    def importances(self, top_n: int | None = None) -> list[tuple[str, float]]:
        """Return gain-based feature importances in descending order, breaking ties by name."""
        importances = zip(
            self.features, self.ensemble.featureImportances.toArray().tolist()
        )
        return sorted(importances, key=lambda item: (-item[1], item[0]))[:top_n]

    def log_losses(self, labelled_df: DataFrame, weight: Column) -> list[float]:
        """Compute the weighted mean log loss after each tree in a single pass."""
        weighted_df = _assemble_features(labelled_df, self.features).withColumn(
            "_weight", weight
        )
        # MLlib reports the deviance, which is twice the log loss.
        return [
            deviance / 2
            for deviance in self.ensemble.evaluateEachIteration(weighted_df)
        ]


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors with labels and weights. Cache `examples` when fitting multiple models."""

    examples: DataFrame
    features: Sequence[str]

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        max_rows: int | None = None,
    ) -> "TrainingSet":
        """Build a training set with balanced class weights, downsampled to about `max_rows` if set.

        MLlib samples per partition, so rows are partitioned and sorted by `row_id` to make the
        model depend only on the data and the seed.
        """
        class_sizes = ClassSizes.of(labelled_df)
        if not class_sizes.total:
            raise MissingDataError("there are no labelled rows to train on")
        if max_rows and class_sizes.total > max_rows:
            random_value = random_uniform(
                col("row_id"), DEFAULT_SEED, "training sample"
            )
            return cls.of(
                labelled_df.filter(random_value < max_rows / class_sizes.total),
                features,
            )
        partitioned_df = (
            labelled_df.select("row_id", TARGET, *features)
            .repartition(_choose_partition_count(class_sizes.total), "row_id")
            .sortWithinPartitions("row_id", TARGET, *features)
        )
        weighted_df = _assemble_features(partitioned_df, features).withColumn(
            "_weight", class_sizes.weight()
        )
        return cls(weighted_df.select("_features", TARGET, "_weight"), tuple(features))

    def fit(self, settings: BoostingSettings) -> DelayModel:
        # MLlib only truncates the lineage of a large ensemble if a checkpoint directory is set.
        get_checkpoint_dir(self.examples.sparkSession)
        classifier = GBTClassifier(
            labelCol=TARGET,
            weightCol="_weight",
            lossType="logistic",
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.subsample,
            featureSubsetStrategy=str(float(settings.feature_share)),
            minInstancesPerNode=settings.min_leaf_rows,
            cacheNodeIds=settings.max_depth > _SHALLOW_DEPTH,
            seed=settings.seed,
        )
        classifier = _set_model_columns(classifier)
        if settings.trees_per_round > 1:
            ensemble = fit_in_rounds(
                classifier, self.examples, settings.trees_per_round
            )
        else:
            ensemble = classifier.fit(self.examples)
        return DelayModel(ensemble, self.features, settings)


def fit_delay_model(
    labelled_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    features: Sequence[str] = MODEL_FEATURES,
    max_rows: int | None = None,
) -> DelayModel:
    """Build a `TrainingSet` and fit the classifier. Uses all rows by default."""
    return TrainingSet.of(labelled_df, features, max_rows).fit(settings)


def _set_model_columns(stage: GBTClassifier | GBTClassificationModel):
    configured_stage = stage.setFeaturesCol("_features").setProbabilityCol(
        "_probability"
    )
    return configured_stage.setRawPredictionCol("").setPredictionCol("")


def _choose_partition_count(row_count: int) -> int:
    preferred = min(_PREFERRED_PARTITIONS, math.ceil(row_count / _MIN_PARTITION_ROWS))
    return max(preferred, math.ceil(row_count / _MAX_PARTITION_ROWS))


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    return assembler.setHandleInvalid("keep").transform(df)
