"""The nearest vectors of a set of queries, by a join of matrix blocks.

Queries and candidates are dealt into blocks, and every block of one meets every block of
the other once. A block's vectors are also held as 8-bit integers: their product gives all
cosines of a tile with a known bound on the error. Only pairs that may still be among a
query's nearest are computed again in double precision, and go into the query's heap.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.pivot_index import matrix
from hirelake.llm.tables import kept
from hirelake.plans.jobs import job

BLOCK_NUMBERS = 1 << 22       # components in a block at most: 32 MB in double precision
TILE_QUERIES, TILE_CANDIDATES = 1_024, 4_096
PAIRS_AT_ONCE = 1 << 16
FOUND = "query_id long, vec_id long, score double"


class Quantised:
    """Unit vectors as 8-bit integers with a scale, and the length of what rounding lost."""

    def __init__(self, unit: np.ndarray):
        self.scale = np.maximum(np.abs(unit).max(axis=1, initial=0), np.finfo(float).tiny) / 127
        self.ints = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.lost = np.linalg.norm(unit - self.ints * self.scale[:, None], axis=1)

    def cosines(self, other: Quantised, mine: slice, theirs: slice) -> tuple[np.ndarray, np.ndarray]:
        """Approximate cosines of two ranges of rows, and how far each may be off."""
        # Products of 8-bit integers are exact in single precision up to 1,024 terms.
        dots = sum((self.ints[mine, i:i + 1024].astype(np.float32) @ other.ints[theirs, i:i + 1024].T.astype(np.float32))
                   .astype(float) for i in range(0, self.ints.shape[1], 1024))
        lost, others = self.lost[mine, None], other.lost[None, theirs]
        return dots * (self.scale[mine, None] * other.scale[theirs]), lost + others + lost * others + 1e-12


def nearest_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, size: int, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query of the block, ties to the smaller id."""
    candidates = candidates.sort_values("id")
    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest.
    same = candidates["vector"].map(lambda v: np.asarray(v).tobytes())
    candidates = candidates[candidates.groupby(same).cumcount() <= k]
    query_ids, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
    a, b = matrix(queries["vector"], size), matrix(candidates["vector"], size)
    small_a, small_b = Quantised(a), Quantised(b)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]      # (cosine, -id), the worst first
    least = np.full(len(a), -np.inf)                                    # a full heap's worst cosine
    for top in range(0, len(a), TILE_QUERIES):
        rows = slice(top, min(top + TILE_QUERIES, len(a)))
        for left in range(0, len(b), TILE_CANDIDATES):
            columns = slice(left, min(left + TILE_CANDIDATES, len(b)))
            near, error = small_a.cosines(small_b, rows, columns)
            near[query_ids[rows, None] == ids[None, columns]] = -np.inf
            bound = least[rows]
            if near.shape[1] > k:
                # At least k candidates of this tile are no farther than this.
                bound = np.maximum(bound, np.partition(near - error, -k, axis=1)[:, -k])
            i, j = np.nonzero((near + error >= bound[:, None]) & (near > -np.inf))
            i, j = i + top, j + left
            cosines = np.concatenate([np.zeros(0), *(
                (a[i[at:at + PAIRS_AT_ONCE]] * b[j[at:at + PAIRS_AT_ONCE]]).sum(axis=1) for at in range(0, len(i), PAIRS_AT_ONCE))])
            order = np.lexsort((j, -cosines, i))
            i, j, cosines = i[order], j[order], cosines[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < k
            for q, c, cosine in zip(i[first].tolist(), ids[j[first]].tolist(), cosines[first].tolist()):
                (heapq.heappush if len(heaps[q]) < k else heapq.heappushpop)(heaps[q], (cosine, -c))
            for q in np.unique(i).tolist():
                if len(heaps[q]) == k:
                    least[q] = heaps[q][0][0]
    rows = [(q, -c, cosine) for q, heap in zip(query_ids.tolist(), heaps) for cosine, c in heap]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest_vectors(table: DataFrame, is_query, k: int, key: str = "vec_id", vector: str = "embedding",
                    block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """The ``k`` rows of ``table`` nearest to each row for which ``is_query`` holds, by
    cosine in double precision: query_id, rank (from 1), vec_id and score. Ties go to the
    smaller key; a query is no neighbour of itself.

    The search is exact. Vectors that are null, zero or hold null or non-finite components
    take no part, nor do rows with a null key. Of rows that share a key the one with the
    greatest vector counts. Vectors of unequal length are compared as if the shorter ended
    in zeros. Other columns are not read. With fewer than ``k`` candidates all are returned.
    """
    sound = (F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = kept(table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
                .where("id is not null and vector is not null").where(sound)
                .groupBy("id").agg(F.max(F.struct("vector", "is_query")).alias("row")).select("id", "row.*"),
                "searched-vectors")
    n, n_queries, size = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    # Blocks hold a bounded number of components, and there are enough pairs of them for all cores.
    block = max(1, block_numbers // (size or 1))
    tall = max(1, math.ceil(n_queries / block))
    wide = max(math.ceil(n / block), math.ceil(table.sparkSession.sparkContext.defaultParallelism / tall))

    def dealt(part: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return part.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    queries = dealt(rows.where("is_query"), "down", tall, "across", wide)
    candidates = dealt(rows, "across", wide, "down", tall)
    found = queries.groupBy("down", "across").cogroup(candidates.groupBy("down", "across")).applyInPandas(
        lambda q, c: nearest_in_block(q, c, size, k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


@job
def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The 5 nearest embeddings of each whose vec_id is divisible by 50."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(table, F.col("vec_id") % every == 0, k)
