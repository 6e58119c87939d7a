"""Connected components by hooking and pointer jumping (Liu and Tarjan 2019)."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, greatest, least, xxhash64

from cargolens.operators.lookups import Lookup, join_lookups
from cargolens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce each connected component to a star graph rooted at its minimum node.

    Edges are (`high`, `low`) pairs with high > low. Each iteration hooks every node to its minimum
    neighbour and moves its edges one step towards the root, so even a chain converges in O(log n)
    iterations. Each iteration is materialized, and the lookup joins distribute the edges of a
    giant component across all tasks to avoid skew.
    """
    edges = materialize(edges.select("high", "low"))
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("low")))
        edges_with_parents = join_lookups(
            edges.withColumn("edge", xxhash64("high", "low")),
            Lookup(parents.toDF("high", "above_high"), ["high"]),
            Lookup(parents.toDF("low", "above_low"), ["low"]),
            identity="edge",
        )
        updated_edges = edges_with_parents.selectExpr(
            "if(low = above_high, high, above_high) AS one",
            "coalesce(above_low, low) AS other",
            "low != above_high OR above_low IS NOT NULL AS has_moved",
        ).filter("one != other")
        endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
            "low"
        )
        unique_edges = updated_edges.groupBy(*endpoints).agg(
            bool_or("has_moved").alias("has_moved")
        )
        observation = Observation()
        observed_edges = unique_edges.observe(
            observation, count_if("has_moved").alias("moves")
        )
        edges = materialize(observed_edges.drop("has_moved"))
        if not observation.get.get("moves"):
            return edges


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's minimum node."""
    nodes, endpoints = np.unique([left, right], return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots][is_leaf]
