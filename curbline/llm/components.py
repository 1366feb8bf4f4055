"""Local (single-task) and distributed connected components over edges between ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from curbline.llm.corpus import checkpoint_and_cleanup


def find_local_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's component, given edges as indices into ``ids``.

    Tasks emit this instead of their edges. It preserves the components but needs only one row
    per id rather than one per pair.
    """
    order = np.argsort(ids, kind="stable")
    rank = np.argsort(order)
    root = np.arange(len(ids))
    left = rank[left]
    right = rank[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return ids[order][root[rank]]


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum id in its ``component``.

    The minimum id itself has no output row. Each iteration connects a node's smaller neighbours
    to the smallest of them, then redirects each edge to its grandparent (pointer jumping), which
    roughly halves path lengths. No step collects all of a node's neighbours in a single task.
    """
    left, right = pairs.columns
    edges = checkpoint_and_cleanup(
        pairs.filter(col(left) != col(right))
        .select(greatest(left, right).alias("node"), least(left, right).alias("parent"))
        .distinct()
    )
    while True:
        min_parents = checkpoint_and_cleanup(
            edges.groupBy("node").agg(
                F.min("parent").alias("lowest"), count("*").alias("parents")
            )
        )
        grandparents = min_parents.select(
            col("node").alias("parent"), col("lowest").alias("grandparent")
        )
        parent_edges = min_parents.select(
            "node", col("lowest").alias("parent"), "parents"
        )
        unconverged = parent_edges.join(grandparents, "parent", "left").filter(
            "parents > 1 OR grandparent IS NOT NULL"
        )
        if unconverged.isEmpty():
            return min_parents.select("node", col("lowest").alias("component"))
        neighbour_edges = (
            edges.join(min_parents.filter("parents > 1"), "node")
            .filter("parent != lowest")
            .select(col("parent").alias("node"), col("lowest").alias("parent"))
        )
        edges = checkpoint_and_cleanup(
            parent_edges.drop("parents")
            .unionByName(neighbour_edges)
            .join(grandparents, "parent", "left")
            .select("node", coalesce("grandparent", "parent").alias("parent"))
            .distinct()
        )
