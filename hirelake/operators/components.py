"""Groups of rows that are connected, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import new_run_dir

HOT_NODES = 10_000     # at most this many nodes have their links dealt over several tasks


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: cuts the lineage and
    keeps costly columns from being computed twice."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_smallest(pairs: DataFrame, smallest: DataFrame, n_pairs: int) -> DataFrame:
    """Join ``pairs`` to their ``a``'s row in ``smallest`` (``a, least, n``). A node with
    over 1 in 5,000 of all links has its pairs dealt over parts, each with a copy of that
    row; there are no more than 10,000 such nodes, as every link has two ends."""
    limit = max(2 * n_pairs // HOT_NODES, 1_000)
    parts = F.ceil(F.col("n") / limit).cast("int")
    hot = smallest.where(F.col("n") > limit).select("a", parts.alias("parts"))
    dealt = (pairs.join(F.broadcast(hot), "a", "left")
             .withColumn("part", F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts"))
    copies = smallest.select("a", "least", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)).alias("part"))
    return dealt.join(copies, ["a", "part"]).drop("part")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by
    its smallest node. Links may repeat; nulls and links of a node to itself are ignored.

    Each round ties a node's larger neighbours to the smallest one around it, then its
    smaller neighbours to the smallest of them, until every component is a star. The
    number of rounds grows with the logarithm of the graph's size.
    """
    def downwards(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state_of(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = saved(downwards(links), "links")
    before, state = None, state_of(links)
    while state != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n"))
        larger = downwards(with_smallest(both.where("b > a"), around, state[0]).select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = saved(larger, "links")
        below = larger.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        smaller = with_smallest(larger, below, state[0]).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(downwards(smaller.union(below.select("a", "least"))), "links")
        before, state = state, state_of(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
