"""Gradient boosting with multiple trees per round, so large ensembles need far fewer data passes.

MLlib's boosting makes one pass for every level of every tree, but its random forests train a level
of all their trees in a single pass. At a low learning rate the gradients change little between
trees, so a round can fit a small forest to the same gradients. Each tree still samples its own rows
and features, and the result is a standard boosted ensemble with MLlib's logistic loss.
"""

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

CHECKPOINT_ROUNDS = 10

# The first tree should predict the signed label, but the initial gradient is twice that value.
_FIRST_TREE_WEIGHT = 0.5
_TREE_PARAMETERS = (
    "featuresCol",
    "weightCol",
    "maxDepth",
    "subsamplingRate",
    "featureSubsetStrategy",
    "minInstancesPerNode",
    "cacheNodeIds",
)


def fit_in_rounds(
    classifier: GBTClassifier, train_df: DataFrame, trees_per_round: int
) -> GBTClassificationModel:
    """Fit the classifier, recomputing the gradients only after every `trees_per_round` trees.

    The first round fits a single tree. The last round is trained in full and then truncated, so a
    smaller ensemble is a prefix of a larger one. Requires a Spark checkpoint directory.
    """
    num_trees = classifier.getMaxIter()
    step_size = classifier.getStepSize()
    later_rounds = [(trees_per_round, step_size)] * math.ceil(
        (num_trees - 1) / trees_per_round
    )
    tree_params = {name: classifier.getOrDefault(name) for name in _TREE_PARAMETERS}
    regressor = RandomForestRegressor(
        labelCol="_gradient", predictionCol="_mean", bootstrap=False, **tree_params
    )
    signed_label = 2.0 * col(classifier.getLabelCol()) - 1
    gradient = 4 * signed_label / (1 + exp(2 * signed_label * col("_margin")))

    df = train_df.withColumn("_margin", lit(0.0))
    trees = []
    weights = []
    cached_dfs = []
    try:
        for round_index, (round_size, weight) in enumerate(
            [(1, _FIRST_TREE_WEIGHT), *later_rounds]
        ):
            df = (df if round_index % CHECKPOINT_ROUNDS else df.checkpoint()).persist()
            cached_dfs.append(df)
            regressor.setParams(
                numTrees=round_size, seed=classifier.getSeed() + round_index
            )
            forest = regressor.fit(df.withColumn("_gradient", gradient))
            if round_index:
                cached_dfs.pop(0).unpersist()
            trees += forest._java_obj.trees()
            weights += [weight] * round_size
            margin = col("_margin") + round_size * weight * col("_mean")
            df = forest.transform(df).withColumn("_margin", margin).drop("_mean")
    finally:
        for cached_df in cached_dfs:
            cached_df.unpersist()
    return _build_ensemble(
        classifier, trees[:num_trees], weights[:num_trees], forest.numFeatures
    )


def _build_ensemble(
    classifier: GBTClassifier,
    trees: Sequence[JavaObject],
    weights: Sequence[float],
    features: int,
) -> GBTClassificationModel:
    """Build a binary GBT model from the given trees, with the classifier's columns and params."""
    gateway = SparkSession.active().sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    tree_array = gateway.new_array(
        ml.regression.DecisionTreeRegressionModel, len(trees)
    )
    weight_array = gateway.new_array(gateway.jvm.double, len(trees))
    for i, weighted_tree in enumerate(zip(trees, weights, strict=True)):
        tree_array[i], weight_array[i] = weighted_tree
    java_model = ml.classification.GBTClassificationModel(
        classifier.uid, tree_array, weight_array, features, 2
    )
    return classifier._copyValues(
        GBTClassificationModel(java_model)._resetUid(classifier.uid)
    ).copy()
