"""Landed CSV history files read as numbered physical lines.

Files are read with the text source, which splits large files into blocks
read in parallel. A line's number is the count of lines in the earlier blocks
of its file plus its position within its own block; the position comes from
``monotonically_increasing_id``, which increases in reading order within a
partition. Only per-block counts are combined (a window over the few blocks
of each file), so no file is ever read by one task as a whole.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.streaming.batches import path_exists

LINES = "table_name string, file_path string, line_no int, line string, landed_at timestamp"


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Select the line and the file metadata the numbering needs."""
    return text.select(F.col("value").alias("line"),
                       F.col("_metadata.file_path").alias("uri"),
                       F.col("_metadata.file_block_start").alias("block_start"),
                       F.col("_metadata.file_modification_time").alias("landed_at"))


def number_lines(lines: DataFrame, root: str) -> DataFrame:
    """(table_name, file_path, line_no, line, landed_at) from text rows with metadata.

    ``file_path`` is relative to ``root`` (for example
    ``landing/employees/2021/07/part.csv``) and ``table_name`` is the folder
    under ``landing/``. The result should be materialised before reuse, since
    the row positions are computed from the scan order.
    """
    root_path = re.sub(r"\A[a-z]+:/+", "/", root.rstrip("/"))
    rel = F.regexp_extract("uri", re.escape(root_path) + r"/(.*)\z", 1)
    rows = lines.withColumn("row", F.monotonically_increasing_id()).withColumn("file_path", rel)
    blocks = rows.groupBy("file_path", "block_start").agg(F.min("row").alias("first_row"),
                                                          F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = rows.join(offsets, ["file_path", "block_start"])
    return numbered.select(
        F.regexp_extract("file_path", r"\Alanding/([^/]+)/", 1).alias("table_name"),
        "file_path",
        (F.col("row") - F.col("first_row") + F.col("offset") + 1).cast("int").alias("line_no"),
        "line", "landed_at")


def read_landed_lines(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every line of the CSV files under ``root/landing[/table]``, numbered (batch read);
    none if that folder doesn't exist yet."""
    path = f"{root.rstrip('/')}/landing" + (f"/{table}" if table else "")
    if not path_exists(spark, path):
        return spark.createDataFrame([], LINES)
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return number_lines(with_file_metadata(text), root)
