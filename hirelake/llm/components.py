"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is
    its smallest node. Nulls and loops are ignored; repeated edges do no harm.

    Each step links every neighbour of a node to the smallest one, first the
    larger neighbours and then the smaller ones, until only stars are left. That
    takes a number of steps logarithmic in the graph's size. Neighbours are never
    gathered in one row: a hub's edges stay spread over tasks.
    """
    def towards_smaller(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = kept(towards_smaller(edges), "component-edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = towards_smaller(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(least.select("a", "least")))
        edges = kept(towards_smaller(smaller), "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def link(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of the positions ``a[i]`` and ``b[i]`` in place; every label
    is the smallest position of its group."""
    while len(a):
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        a, b, high, low = a[apart], b[apart], high[apart], low[apart]
        np.minimum.at(label, high, low)
        while True:
            root = label[label]
            if np.array_equal(root, label):
                break
            label[:] = root
