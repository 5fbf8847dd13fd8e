"""Loading a lasting warehouse: migrate the history, apply the insert requests, back up.

Each load is a numbered run whose steps commit their work under the warehouse's root
before they append. A load that stops is taken up again by the next one; a finished one
leaves a record of its files and requests, so that later loads add only new ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators import snapshots as S
from hirelake.operators.ingest import run_ingest
from hirelake.operators.migration import run_migration
from hirelake.specs import SPECS
from hirelake.streaming.batches import committed_work, path_exists, write_text

FINISHED = "_FINISHED"


def current_run(warehouse) -> str:
    """Folder of the first run that has not finished: the last one if it stopped, else a new one."""
    runs = (f"{warehouse.root}/_runs/{n}" for n in count())
    return next(run for run in runs if not path_exists(warehouse.spark, f"{run}/{FINISHED}"))


def load_history_and_requests(warehouse, lines: Callable[[str], DataFrame], requests: DataFrame, run: str) -> None:
    """Load new history files into each table, then apply the requests without an outcome yet.

    ``lines`` gives the history lines of a table by its name. The table ``sources`` notes
    where each row came from.
    """
    for spec in SPECS.values():
        run_migration(warehouse, lines(spec.name), spec, f"{run}/migrate-{spec.name}", trace=True)
    answered = warehouse.read("outcomes").select("request_id")
    run_ingest(warehouse, requests.join(answered, "request_id", "left_anti"), f"{run}/ingest", trace=True)


def back_up(warehouse, table: str, run: str) -> DataFrame:
    """A new snapshot of a table, once in a run: table_name, snapshot_name, rows."""
    def write(work: str) -> None:
        name, path = S.backup(warehouse.spark, warehouse.read(table), f"{warehouse.root}/_backups", table)
        S.read_snapshot(warehouse.spark, path).agg(F.count("*").alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("snapshot_name"), "rows").write.parquet(work)

    return warehouse.spark.read.parquet(committed_work(warehouse.spark, f"{run}/backup-{table}", 0, write)[0])


def load_warehouse(warehouse, lines: Callable[[str], DataFrame], requests: DataFrame) -> DataFrame:
    """One load, and for each table what the warehouse then holds: rows ``migrated`` from
    history, lines ``quarantined``, rows ``inserted`` by requests, records ``rejected``, and
    ``rows``, counted in the table's new snapshot."""
    warehouse.create_hiring_tables()
    run = current_run(warehouse)
    load_history_and_requests(warehouse, lines, requests, run)
    backups = reduce(DataFrame.union, [back_up(warehouse, table, run) for table in SPECS])
    write_text(warehouse.spark, f"{run}/{FINISHED}", "")

    def total(log: str, value: F.Column, name: str) -> DataFrame:
        return warehouse.read(log).groupBy("table_name").agg(value.cast("bigint").alias(name))

    totals = [total("loaded_files", F.sum("loaded"), "migrated"), total("quarantine", F.count("*"), "quarantined"),
              total("outcomes", F.sum("inserted"), "inserted"), total("rejects", F.count("*"), "rejected")]
    joined = reduce(lambda a, b: a.join(b, "table_name", "left"), totals, backups)
    return joined.na.fill(0).select("table_name", "migrated", "quarantined", "inserted", "rejected", "rows")
