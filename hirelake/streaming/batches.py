"""Replay-safe micro-batches for ``foreachBatch`` sinks.

``foreachBatch`` is at-least-once: after a failure the same batch id runs
again, possibly after some of its rows were already appended. Two rules make
the sinks exactly-once in effect:

* A batch's decisions are computed once and saved under its batch id before
  anything is appended (each attempt in its own folder, marked committed when
  complete). A replay reuses them, since recomputing would read tables that
  already hold part of the batch.
* On a replay, appends skip rows whose key the target already holds. A first
  attempt appends directly, so the target is not scanned on every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_COMMITTED"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = file_system(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def committed_work(spark: SparkSession, root: str, batch_id: int,
                   compute: Callable[[str], None]) -> tuple[str, bool]:
    """Run ``compute(work_dir)`` once for batch ``batch_id`` and commit its folder.

    Returns the committed work folder and whether it came from an earlier
    attempt (the batch is replayed). Whatever ``compute`` wrote there is what
    every attempt of the batch reads afterwards.
    """
    batch_dir = f"{root.rstrip('/')}/batch={batch_id}"
    marker = f"{batch_dir}/{COMMITTED}"
    if path_exists(spark, marker):
        return read_text(spark, marker), True
    attempt = f"{batch_dir}/attempt={uuid.uuid4().hex}"
    compute(attempt)
    write_text(spark, marker, attempt)
    return attempt, False


def saved_batch(spark: SparkSession, root: str, batch_id: int,
                compute: Callable[[str], dict[str, DataFrame]]) -> tuple[dict[str, DataFrame], bool]:
    """The named DataFrames of batch ``batch_id``, computed and saved on first use.

    ``compute`` gets a fresh work folder for the attempt. Returns the frames
    read back from storage (so every later step sees exactly what was saved)
    and whether they came from an earlier attempt, i.e. the batch is replayed.
    """
    batch_dir = f"{root.rstrip('/')}/batch={batch_id}"
    marker = f"{batch_dir}/{COMMITTED}"
    replayed = path_exists(spark, marker)
    if replayed:
        attempt = read_text(spark, marker)
        names = read_text(spark, f"{attempt}/_NAMES").split(",")
    else:
        attempt = f"{batch_dir}/attempt={uuid.uuid4().hex}"
        frames = compute(f"{attempt}/_work")
        for name, df in frames.items():
            df.write.parquet(f"{attempt}/{name}")
        names = list(frames)
        write_text(spark, f"{attempt}/_NAMES", ",".join(names))
        write_text(spark, marker, attempt)
    return {name: spark.read.parquet(f"{attempt}/{name}") for name in names}, replayed


def append_saved(warehouse, table: str, rows: DataFrame, keys: list[str], replayed: bool) -> None:
    """Append a batch's saved rows; on a replay, only those whose key the table
    does not hold yet (an earlier attempt may have appended some of them)."""
    warehouse.create(table)
    if replayed:
        present = warehouse.read(table).select(*keys)
        rows = rows.join(present, keys, "left_anti")
    warehouse.append(table, rows)


def latest_batch_dir(spark: SparkSession, root: str) -> str | None:
    """Folder of the committed attempt with the highest batch id under ``root``."""
    if not path_exists(spark, root):
        return None
    fs, p = file_system(spark, root)
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix(f"/{COMMITTED}")):
            n = int(name.split("=", 1)[1])
            best = n if best is None or n > best else best
    if best is None:
        return None
    return read_text(spark, f"{root.rstrip('/')}/batch={best}/{COMMITTED}")
