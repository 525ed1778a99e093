"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import stored


def roots(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """Smallest node reachable from each of ``nodes`` nodes along the edges (left, right)."""
    root = np.arange(nodes)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b) but those that are their component's smallest.

    Two steps alternate until nothing changes: every node's larger neighbours, then its smaller
    ones, are tied to the smallest neighbour. Edges end as stars around the smallest node, after a
    number of rounds that grows with the logarithm of the longest path. Each step is a minimum per
    node and a join, so a node with millions of neighbours never has to fit in one task. Loops and
    repeated edges do no harm; edges with a null end are ignored.
    """
    ties = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    ties = stored(ties.distinct(), "ties")
    state = None
    while True:
        both = ties.unionByName(ties.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        larger = (ties.select(F.col("low").alias("node"), F.col("high").alias("high"))
                  .join(least.withColumnRenamed("high", "node"), "node").select("high", F.col("least").alias("low")))
        larger = larger.distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"))
        ties = stored(smaller.distinct(), "ties")
        now = ties.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return ties.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
