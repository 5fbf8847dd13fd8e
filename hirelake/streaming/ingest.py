"""Continuous ingest of insert requests, routed to each request's table.

Every micro-batch drops requests that already have an outcome (a redelivery
is processed once), decides the rest against the tables as they stand, and
commits the checked records and decisions under the batch id; the rows,
rejects and outcomes to append are derived from that committed folder, and a
replay appends only keys not yet present. Outcomes are appended last, so a
batch that stops after appending rows is replayed from its saved decisions
on restart without duplicating anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.ingest import load_plan, plan_ingest
from hirelake.specs import SPECS
from hirelake.streaming.batches import append_saved, committed_work


def ingest_batch(warehouse, state_dir: str, tables: list[str] | None = None,
                 after_append: Callable[[int], None] | None = None):
    tables = tables or list(SPECS)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def decide(work_dir: str) -> None:
            done = warehouse.read("outcomes").select("request_id")
            fresh = batch.join(done, "request_id", "left_anti")
            plan_ingest(fresh, {t: warehouse.read(t) for t in tables}, work_dir)

        work_dir, replayed = committed_work(spark, state_dir, batch_id, decide)
        plan = load_plan(spark, work_dir)
        for t in tables:
            append_saved(warehouse, t, plan.inserted(t), [SPECS[t].key], replayed)
        append_saved(warehouse, "rejects", plan.rejects(), ["request_id", "pos"], replayed)
        if after_append is not None:
            after_append(batch_id)
        append_saved(warehouse, "outcomes", plan.outcomes(), ["request_id"], replayed)

    return process


def run_ingest_stream(requests_stream: DataFrame, warehouse, state_dir: str, checkpoint: str,
                      tables: list[str] | None = None, available_now: bool = True,
                      after_append: Callable[[int], None] | None = None) -> StreamingQuery:
    """Ingest the request stream into the warehouse tables (all available input, then stop)."""
    for t in (*(tables or SPECS), "rejects", "outcomes"):
        warehouse.create(t)
    writer = (requests_stream.writeStream
              .foreachBatch(ingest_batch(warehouse, state_dir, tables, after_append))
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
