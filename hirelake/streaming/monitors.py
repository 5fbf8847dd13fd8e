"""Streaming monitor of rejected records per hour of arrival.

Redeliveries are dropped by request_id, however late they come; records are
validated by their table's rules in one stateless pass, and rejects are counted per
one-hour tumbling window of ``received_at`` and error. The count runs in complete
mode, so a late request still lands in its own window. The state holds the ids of
all requests seen, without their bodies, and one row per window and error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.validation import validate_any
from hirelake.sources.requests import parse_bodies, request_elements
from hirelake.streaming.batches import latest_batch_dir


def rejects_per_hour(requests_stream: DataFrame) -> DataFrame:
    first_deliveries = requests_stream.dropDuplicates(["request_id"])
    rejects = validate_any(request_elements(parse_bodies(first_deliveries))).where(F.col("error").isNotNull())
    return (rejects.groupBy(F.window("received_at", "1 hour").alias("w"), "error")
            .agg(F.count(F.lit(1)).alias("rejects"))
            .select(F.col("w.start").alias("window_start"), "error", "rejects"))


def start_complete_sink(result: DataFrame, results_dir: str, checkpoint: str,
                        available_now: bool = True, **trigger) -> StreamingQuery:
    """Run an aggregation in complete mode, saving each batch's full result under
    ``results_dir/batch=<id>``; :func:`read_latest` returns the newest."""
    from hirelake.streaming.batches import saved_batch

    def save(batch: DataFrame, batch_id: int) -> None:
        saved_batch(batch.sparkSession, results_dir, batch_id, lambda work_dir: {"result": batch})

    writer = (result.writeStream.outputMode("complete").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def read_latest(spark, results_dir: str, empty_schema: str) -> DataFrame:
    attempt = latest_batch_dir(spark, results_dir)
    if attempt is None:
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(f"{attempt}/result")
