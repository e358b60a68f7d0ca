"""Connected components: a vectorised union inside a task, and an iterative join across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node of each of ``n`` nodes' components, given links as index arrays."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(jumped := root[root], root):
            root = jumped
    return root


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest reachable node.

    Each round moves every link's larger end to the smallest neighbour of its
    smaller end, then hangs all smaller neighbours of a node on the smallest
    one. The links shrink to stars in a logarithmic number of rounds. Both
    steps are an aggregate that combines before its shuffle and an equality
    join, so a hub with very many links is never gathered in one task. A round
    reads only the table that the previous one stored. Self-links and nulls
    are ignored; no links give an empty result.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    current, mark, step = scratch.keep(ordered.distinct(), "links-0"), None, 0
    while True:
        seen = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == mark or seen[0] == 0:
            break
        mark, step = seen, step + 1
        ends = current.select(F.col("a").alias("b"), F.col("b").alias("near")).unionByName(
            current.select("b", F.col("a").alias("near")))
        least = ends.groupBy("b").agg(F.min("near").alias("near"))
        lifted = current.join(least, "b").select("a", F.least("b", "near").alias("b")).distinct()
        top = lifted.groupBy("a").agg(F.min("b").alias("top"))
        hung = lifted.join(top, "a").where("b > top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        following = scratch.keep(
            hung.unionByName(top.select("a", F.col("top").alias("b"))).distinct(), f"links-{step}")
        scratch.drop(f"links-{step - 1}")
        current = following
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
