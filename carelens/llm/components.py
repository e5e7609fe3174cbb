"""Connected components of links, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import stored


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``0..n-1`` is connected to by the links ``a[i]``-``b[i]``."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (longs ``a``, ``b``) with the smallest node of its component.

    Each step points the larger neighbours of a node, then the smaller ones, to the smallest
    node near it, until every node points to the smallest of all. Steps exchange one minimum
    for each node and task, and start from stored tables. Returns ``node``, ``component``.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to").distinct()
    links, before = stored(links, "links"), None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        up = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        up = up.where("node != to").distinct()
        least = up.groupBy("node").agg(F.min("to").alias("least"))
        down = up.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = stored(down.unionByName(least.withColumnRenamed("least", "to")).distinct(), "links")
    return links.select("node", F.col("to").alias("component")).unionByName(
        links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    )


def _digest(links: DataFrame) -> tuple:
    """Number of links and a sum that tells sets of links apart."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38, 0)"))).first())
