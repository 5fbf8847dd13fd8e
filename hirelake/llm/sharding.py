"""Extendible hashing: shards of bounded size from a directory of hash prefixes.

A shard is a prefix of the key's hash bits. Only prefixes whose rows exceed the
byte limit take another bit, so an uneven input gets longer prefixes just where
it is heavy. Sizes come from one aggregate over hash slots; everything is done
in DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import documents, kept
from hirelake.plans.jobs import job

SHARD_BYTES = 64 * 2 ** 20
HASH_BITS = 64


def bits(offset: int, width: int) -> Column:
    """``width`` bits of a row's hash from ``offset``. The first 64 come from the
    key; rows of one key are told apart by 64 further bits."""
    word = F.col("key_hash") if offset < HASH_BITS else F.col("row_hash")
    return F.shiftrightunsigned(F.shiftleft(word, offset % HASH_BITS), HASH_BITS - width)


def directory_of(rows: DataFrame, offset: int, width: int, limit: int) -> DataFrame:
    """For every slot of ``width`` hash bits below a prefix, the shortest longer
    prefix that fits the limit; ``found`` is null where the slot itself is too large.
    A single row always fits: it can't be split."""
    slots = rows.groupBy("prefix", bits(offset, width).alias("slot")).agg(
        F.sum("row_bytes").alias("bytes"), F.count("*").alias("rows"))
    above = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(width)))).withColumn(
        "node", F.floor(F.col("slot") / F.pow(F.lit(2), F.lit(width) - F.col("depth"))).cast("long"))
    fitting = above.groupBy("prefix", "depth", "node").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")).where(
        (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    return (above.join(fitting, ["prefix", "depth", "node"], "left")
            .groupBy("prefix", "slot")
            .agg(F.min(F.when(F.col("shard_rows").isNotNull(),
                              F.struct("depth", "node", "shard_bytes", "shard_rows"))).alias("found")))


def binary(number: Column, width: Column) -> Column:
    """The last ``width`` binary digits of ``number``, leading zeros included."""
    return F.when(width == 0, F.lit("")).otherwise(F.lpad(F.conv(number.cast("string"), 10, 2), width, "0"))


def assign_shards(rows: DataFrame, key: str, row_bytes: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with ``shard`` (its hash prefix as binary digits), ``shard_bytes``
    and ``shard_rows``; input columns of these names are replaced.

    No shard exceeds ``limit`` bytes unless it holds a single larger row. Rows of
    one key stay together while they fit and are split by row beyond that; a null
    key is a key like any other, a null size counts as 0. An empty table gives an
    empty result. Keep ``rows`` narrow: it is joined with the directory.
    """
    added = ["shard", "shard_bytes", "shard_rows"]
    columns = [c for c in rows.columns if c not in added]
    pending = rows.select(
        F.struct(*columns).alias("row"), F.coalesce(row_bytes, F.lit(0)).cast("long").alias("row_bytes"),
        F.xxhash64(key).alias("key_hash"), F.xxhash64(F.monotonically_increasing_id()).alias("row_hash"),
        F.lit("").alias("prefix"))
    # Written once: a row keeps its hash when a task runs again or a later round reads it.
    pending = kept(pending, "shard-rows")
    total = pending.agg(F.sum("row_bytes")).first()[0] or 0
    # A few bits more than evenly filled shards need, so that one pass nearly always suffices.
    width = min(24, 3 + math.ceil(math.log2(1 + total / limit)))
    done, offset = [], 0
    while True:
        directory = directory_of(pending, offset, width, limit).checkpoint()
        slotted = pending.withColumn("slot", bits(offset, width)).join(directory, ["prefix", "slot"])
        done.append(slotted.where("found is not null").select(
            "row.*", F.concat("prefix", binary(F.col("found.node"), F.col("found.depth"))).alias("shard"),
            "found.shard_bytes", "found.shard_rows"))
        offset += width
        if offset % HASH_BITS + width > HASH_BITS:
            offset += HASH_BITS - offset % HASH_BITS
        if offset >= 2 * HASH_BITS or directory.where("found is null").isEmpty():
            break
        pending = slotted.where("found is null").select(
            "row", "row_bytes", "key_hash", "row_hash",
            F.concat("prefix", binary(F.col("slot"), F.lit(width))).alias("prefix"))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


@job
def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document when texts are laid out in shards of at most 64 MB."""
    sizes = documents(spark, data_dir).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return assign_shards(sizes, "doc_id", F.col("n_bytes"))
