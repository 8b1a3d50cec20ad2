"""Connected components of a graph held as an edge table.

Alternating star contraction: every round hangs a node's neighbours on the
smallest one nearby, so components shrink to stars in a few rounds, however
long their chains. Rounds are checkpointed, nothing is collected, and a node
with very many edges meets only joins and sums that Spark can split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.sources.workspace import ensure_checkpoint_dir


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(_turned(edges))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b`` but the roots, which are the smallest nodes."""
    ensure_checkpoint_dir(edges.sparkSession)
    larger_first = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = larger_first.distinct().checkpoint(), None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, stars = now, _small_star(_large_star(stars)).checkpoint()


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node that the links ``a[i], b[i]`` reach."""
    label = np.arange(n)
    while len(a):
        x, y = label[a], label[b]
        open_links = x != y
        if not open_links.any():
            break
        a, b, x, y = a[open_links], b[open_links], x[open_links], y[open_links]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            further = label[label]
            if np.array_equal(further, label):
                break
            label = further
    return label
