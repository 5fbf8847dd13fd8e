"""Recovery of a lost table from its backups and the requests received since."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators import snapshots as S
from hirelake.operators.ingest import plan_ingest
from hirelake.specs import TableSpec


def newest_restorable(backup_rows: DataFrame, spec: TableSpec):
    """Name and time of the newest snapshot that a restore accepts; None without one."""
    health = S.snapshot_health(backup_rows, spec).where("restorable").withColumn("taken_at", S.taken_at(F.col("snapshot_name")))
    return health.where("taken_at is not null").orderBy(F.desc("taken_at")).select("snapshot_name", "taken_at").first()


def recover(warehouse, spec: TableSpec, backup_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace ``spec``'s table by its newest restorable snapshot and replay on it the
    requests received after that snapshot, one at a time in request order.

    Damaged snapshots are passed over. Without a restorable one the table is empty and
    nothing is replayed. Every recovery starts from the snapshot, so repeating one, or
    starting again after a failure, gives the same table. Rejects and outcomes are not
    logged again.
    """
    warehouse.create(spec.name)
    newest = newest_restorable(backup_rows, spec)
    if newest is None:
        warehouse.replace(spec.name, warehouse.spark.createDataFrame([], spec.schema))
        return warehouse.read(spec.name)
    snapshot = backup_rows.where(F.col("snapshot_name") == newest["snapshot_name"]).drop("snapshot_name")
    S.restore(warehouse, spec, snapshot)
    later = requests.where((F.col("table_name") == spec.name) & (F.col("received_at") > F.lit(newest["taken_at"])))
    work = f"{warehouse.root}/_work/recover-{spec.name}-{uuid.uuid4().hex[:12]}"
    plan = plan_ingest(later, {spec.name: warehouse.read(spec.name)}, work)
    warehouse.append(spec.name, plan.inserted(spec.name))
    return warehouse.read(spec.name)
