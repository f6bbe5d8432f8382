"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import work_root


def local_roots(n: int, links) -> np.ndarray:
    """Smallest row index reachable from each of ``n`` rows.

    ``links(roots)`` yields pairs of index arrays and may read the current roots
    to leave out pairs that are already connected.
    """
    roots = np.arange(n)
    for left, right in links(roots):
        while True:
            a, b = roots[left], roots[right]
            apart = a != b
            if not apart.any():
                break
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(roots, high, low)
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a`` and ``b``) to its component's smallest node.

    Returns ``node`` and ``component``, also for the smallest nodes themselves.
    Each pass first hooks every node's larger neighbours to its smallest
    neighbour, then its smaller ones, until each component is a star.  Both
    steps aggregate before they join, so a node with very many links is no
    single group's burden.  A pass is cut off by a checkpoint in shared storage.
    """
    work_root(links.sparkSession)  # checkpoints need the shared folder
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node > low")
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy("node").agg(F.min("low").alias("near")).withColumn("near", F.least("node", "near"))
        edges = (both.where("low > node").join(smallest, "node")
                 .select(F.col("low").alias("node"), F.col("near").alias("low")).distinct())
        smallest = edges.groupBy("node").agg(F.min("low").alias("near"))
        edges = (edges.join(smallest, "node").where("low > near")
                 .select(F.col("low").alias("node"), F.col("near").alias("low"))
                 .unionByName(smallest.withColumnRenamed("near", "low")).distinct().checkpoint())
    return (edges.select("node", F.col("low").alias("component"))
            .unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
