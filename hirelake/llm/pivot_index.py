"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by the order of its nearest reference points, the pivots.
Close vectors share most of their first pivots, so vectors are filed under each pair
of them, and two vectors are retrieved for each other when they share at least two.
Retrieved pairs are verified by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components, link
from hirelake.llm.tables import kept, split_hot_keys
from hirelake.plans.jobs import job

MIN_COSINE = 0.95
NEAREST = 6               # pivots that describe a vector
MAX_PIVOTS = 16_384       # the most that are ever sampled and broadcast
TILE_ROWS = 1_024
TILE = ["key", "tile_lo", "tile_hi"]


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Unit vectors as rows; missing last components count as zero."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    # Scaled first, so that squares neither overflow nor vanish.
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), np.finfo(float).tiny)


def verified_links(batches: Iterator[pd.DataFrame], size: int, min_cosine: float) -> Iterator[pd.DataFrame]:
    """For each tile, how many vectors each node links with, copies included, and
    links that connect all of them. A pair that meets in several lists counts where
    its first two shared pivots are the key."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        unit = matrix(rows["vector"], size)
        side, low, high = (rows[c].to_numpy() for c in ("side", "tile_lo", "tile_hi"))
        close = np.triu(unit @ unit.T >= min_cosine - 1e-9, 1)
        if low[0] != high[0]:
            close |= close.T
            close &= (side[:, None] == low[0]) & (side == high[0])
        a, b = np.nonzero(close)
        # The product above may round otherwise than a plain sum; the limit is checked on that.
        exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
        a, b = a[exact], b[exact]
        label = np.arange(len(rows))
        link(label, a, b)
        pivots = np.sort(np.stack(rows["pivots"].to_numpy()), axis=1)
        links_of, copies = np.zeros(len(rows), np.int64), rows["copies"].to_numpy()
        for at in range(0, len(a), 1 << 16):
            i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            shared = (pivots[i][:, :, None] == pivots[j][:, None, :]).any(axis=2)
            first = np.argmax(shared, axis=1)
            shared[np.arange(len(i)), first] = False
            second = np.argmax(shared, axis=1)
            here = pivots[i, first] * MAX_PIVOTS + pivots[i, second] == rows["key"].iloc[0]
            np.add.at(links_of, i[here], copies[j[here]])
            np.add.at(links_of, j[here], copies[i[here]])
        node = rows["node"].to_numpy()
        out = pd.DataFrame({"node": node, "links": links_of, "other": node[label]})
        return out[(out["links"] > 0) | (out["other"] != out["node"])]

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        keys = rows[TILE].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        rest = rows.iloc[starts[-1]:]
        found = [links(rows.iloc[a:b]) for a, b in zip(starts, starts[1:]) if b - a > 1]
        if found:
            yield pd.concat(found, ignore_index=True)
    if rest is not None and len(rest) > 1:
        yield links(rest)


def sample_pivots(distinct: DataFrame, n: int, size: int, min_cosine: float) -> np.ndarray:
    """Up to ``n`` of the vectors by the order of their hash, none close to another.

    A large group of close vectors would else supply many pivots, and chance would pick
    each member's nearest among them. Vectors on two sides of a third that both link
    with count as close, so such a group has a pivot or two in common.
    """
    rows = distinct.orderBy(F.xxhash64("node"), "node").limit(min(MAX_PIVOTS, 4 * n)).select("vector").toPandas()
    sample, limit = matrix(rows["vector"], size), max(0.5, 2 * min_cosine ** 2 - 1)
    apart, chosen = np.ones(len(sample), bool), []
    for i in range(len(sample)):
        if apart[i] and len(chosen) < n:
            chosen.append(i)
            apart[i + 1:] &= sample[i + 1:] @ sample[i] < limit
    return sample[chosen]


def link_near_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                      min_cosine: float = MIN_COSINE, nearest: int = NEAREST) -> DataFrame:
    """One row per row of ``table``: its key, ``n_links`` (other rows it is linked with
    directly), ``component_id`` (smallest key reachable by links, itself included) and
    ``kept`` (whether that is its own).

    Every row is indexed. Vectors that are null, zero or hold a null or non-finite
    component link with nothing. Equal vectors are compared once and counted as often
    as they occur. Vectors of unequal length are compared as if the shorter ended in
    zeros. Rows with a null key count as links but name no component. Other columns
    are not read.

    The pivots are a sample of up to 2 * sqrt(rows) vectors, at most 16,384, that are not
    close to each other. If all vectors are close to a few, all are compared. No pair below
    ``min_cosine`` is linked. Pairs just above it are missed when they share fewer
    than two of their nearest pivots; the tests hold recall above 0.9.
    """
    sound = (F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = table.select(F.col(key).alias("id"), F.col(vector).alias("vector")).withColumn(
        "vector", F.when(sound, F.col("vector")))
    distinct = kept(rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    n, size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    pivots = sample_pivots(distinct, min(MAX_PIVOTS, max(16, 2 * math.isqrt(n))), size or 1, min_cosine)
    if len(pivots) <= nearest:
        pivots = pivots[:1]  # all vectors would share all pivots: one list does
    nearest = min(nearest, len(pivots))

    @F.pandas_udf("array<int>")
    def permutation(vectors: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(vectors), 1024):
            near = matrix(vectors.iloc[at:at + 1024], size) @ pivots.T
            first = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
            order = np.argsort(-np.take_along_axis(near, first, 1), axis=1, kind="stable")
            out.extend(np.take_along_axis(first, order, 1).astype("int32"))
        return pd.Series(out, index=vectors.index)

    filed = distinct.where("node is not null").withColumn("pivots", permutation("vector"))
    ordered = filed.withColumn("ordered", F.array_sort("pivots"))
    pairs = [F.col("ordered")[i].cast("long") * MAX_PIVOTS + F.col("ordered")[j]
             for i, j in combinations(range(nearest), 2)] or [F.lit(0).cast("long")]
    lists = split_hot_keys(ordered.withColumn("key", F.explode(F.array(*pairs))).drop("ordered"),
                           "key", "node", TILE_ROWS)
    found = kept(lists.repartition(*TILE).sortWithinPartitions(*TILE)
                 .mapInPandas(lambda batches: verified_links(batches, size, min_cosine),
                              "node long, links long, other long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.join(nodes, "vector", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


@job
def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of every embedding, by a cosine of at least 0.95."""
    return link_near_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
