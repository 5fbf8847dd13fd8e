"""Incremental migration: load history files as they land, each file once.

The streaming text source remembers in its checkpoint which files earlier
runs took, so a run with no new files adds nothing. Each micro-batch numbers
its lines, classifies them against the ids already in the table, saves that
classification under the batch id, and then appends kept rows, quarantined
lines and the file log, each skipping keys already present. A run stopped
mid-batch replays the batch from its saved classification on restart and
loads every line exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators import migration as M
from hirelake.sources.history import number_lines, with_file_metadata
from hirelake.specs import SPECS
from hirelake.streaming.batches import append_saved, saved_batch


BATCH_BYTES = 4 * 2 ** 30    # files of this size in all make a micro-batch; each has fixed costs


def landed_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    text = (spark.readStream.format("text")
            .option("recursiveFileLookup", "true")
            .option(*limit)
            .load(f"{root.rstrip('/')}/landing/{table}"))
    return with_file_metadata(text)


def migration_batch(warehouse, root: str, table: str, state_dir: str,
                    after_append: Callable[[int], None] | None = None):
    spec = SPECS[table]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def compute(work_dir: str):
            # number lines on the scan's own partitions, then keep them fixed
            number_lines(batch, root).write.parquet(f"{work_dir}/lines")
            lines = spark.read.parquet(f"{work_dir}/lines")
            loaded = warehouse.read(table).select(F.col(spec.key).cast("decimal(38,0)").alias("id_value"))
            M.classify_lines(lines, spec, loaded).drop("raw").write.parquet(f"{work_dir}/classified")
            classified = spark.read.parquet(f"{work_dir}/classified")
            return {"kept": M.kept_rows(classified, spec),
                    "quarantine": M.quarantined(classified),
                    "files": M.file_inventory(classified)}

        saved, replayed = saved_batch(spark, state_dir, batch_id, compute)
        append_saved(warehouse, table, saved["kept"], [spec.key], replayed)
        append_saved(warehouse, "quarantine", saved["quarantine"], ["file_path", "line_no"], replayed)
        if after_append is not None:
            after_append(batch_id)
        append_saved(warehouse, "loaded_files", saved["files"], ["file_path"], replayed)

    return process


def run_incremental_migration(spark: SparkSession, root: str, table: str, warehouse, state_dir: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              after_append: Callable[[int], None] | None = None) -> StreamingQuery:
    """Load every file landed under ``root/landing/<table>`` not loaded before, then stop.
    A micro-batch takes 4 GB of files, or ``max_files_per_trigger``."""
    for t in (table, "quarantine", "loaded_files"):
        warehouse.create(t)
    query = (landed_stream(spark, root, table, max_files_per_trigger).writeStream
             .foreachBatch(migration_batch(warehouse, root, table, state_dir, after_append))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
