"""Exact de-duplication of texts with a two-pass Bloom filter, in DataFrame operations only.

The first pass counts the filter cells that text hashes fall into and keeps the
cells hit more than once. The second pass tests every row: a row with a cell hit
only once has a text of its own and passes straight through; only the others are
shuffled to find their groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import documents
from hirelake.plans.jobs import job

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEGMENT_CELLS = 32768           # cells of one bitmap that the bitmap functions build
CELLS_PER_ROW = 64
MAX_FILTER_CELLS = 2 ** 30      # 128 MB: the most that is ever broadcast


def folded(text: Column) -> Column:
    """Null as empty text, A-Z in lower case, every other character as it is."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def repeated_cells(hashes: DataFrame, segments: int) -> DataFrame:
    """Bloom filter of the cells that more than one row of ``hashes`` falls into:
    one bitmap for each segment. Both cells of a row lie in one segment."""
    return (hashes.select(F.pmod("hash", F.lit(segments)).alias("segment"), F.explode(cells()).alias("cell"))
            .groupBy("segment", "cell").agg(F.count("*").alias("hits")).where("hits > 1")
            .groupBy("segment").agg(F.bitmap_construct_agg("cell").alias("bitmap")))


def cells() -> Column:
    """The two different cells of a row's hash, from bits the segment doesn't use."""
    first = F.shiftrightunsigned("hash", 49)
    step = F.shiftrightunsigned("hash", 34).bitwiseAND(F.lit(SEGMENT_CELLS - 2)) + 1
    return F.array(first, F.pmod(first + step, F.lit(SEGMENT_CELLS)))


def is_set(bitmap: str, cell: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(cell, F.lit(8)))), F.lit(2)) == 1


def mark_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; a null text is empty.
    Added columns: ``keep_id`` (largest key of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the folded text; input columns of these names
    are replaced. Rows that share text and key stay or go together: nothing tells them
    apart when a task runs again. Rows with a null key count in the group and stay only
    if all of it has none.

    The filter has 64 cells a row up to 2^30 cells (128 MB broadcast). Beyond
    about 16 million rows it fills up: more rows are shuffled, none is missed.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    columns = [c for c in docs.columns if c not in added]
    wanted = max(1, docs.count()) * CELLS_PER_ROW
    segments = 2 ** math.ceil(math.log2(max(1, min(wanted, MAX_FILTER_CELLS) / SEGMENT_CELLS)))
    # Texts equal under A-Z folding are also equal in lower case, which is cheaper to make.
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = rows.withColumn("hash", F.xxhash64(F.lower("body")))
    repeated = repeated_cells(rows.select("hash"), segments)
    tested = (rows.withColumn("segment", F.pmod("hash", F.lit(segments)))
              .join(F.broadcast(repeated), "segment", "left")
              .withColumn("maybe", F.coalesce(is_set("bitmap", cells()[0]) & is_set("bitmap", cells()[1]),
                                              F.lit(False))))
    digest = F.sha2(folded(F.col("body")), 256)
    own_key = F.col(f"row.`{key}`")
    alone = tested.where(~F.col("maybe")).select(
        "row", own_key.alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest.alias("text_sha256"))
    suspects = tested.where("maybe").select("row", digest.alias("text_sha256"))
    groups = suspects.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.max(own_key).alias("keep_id"))
    grouped = suspects.join(groups, "text_sha256").select(
        "row", "keep_id", "group_size", own_key.eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped).select("row.*", *added)


@job
def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the document that stays for its text, the number of
    equal texts, whether this one stays, and the digest of the folded text."""
    marked = mark_exact_duplicates(documents(spark, data_dir).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
