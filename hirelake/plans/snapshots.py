"""Backup and restore jobs, and reports over backup snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.jobs import job
from hirelake.operators import reports as R
from hirelake.operators import snapshots as S
from hirelake.operators.recovery import recover
from hirelake.session import new_run_dir
from hirelake.sources.tables import HiringData
from hirelake.specs import EMPLOYEES, SPECS
from hirelake.warehouse import Warehouse

DEFAULT_RESTORE_SNAPSHOT = "employees_backup_2023-12-31T23-00-04"
DEFAULT_DIFF_OLDER = "employees_backup_2023-09-30T23-00-03"
DEFAULT_DIFF_NEWER = "employees_backup_2023-12-31T23-00-04"
DEFAULT_REPORT_SNAPSHOT = "employees_backup_2024-01-15T23-00-02"


def backup_table(spark: SparkSession, rows: DataFrame, table: str, root: str | None = None) -> tuple[str, str]:
    """Back up ``rows`` to a new snapshot of ``table``; returns (snapshot name, path)."""
    root = root or new_run_dir(spark, "backups")
    return S.backup(spark, rows, root, table)


def _backup_and_read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    _, path = backup_table(spark, getattr(HiringData(spark, data_dir), table), table)
    return S.read_snapshot(spark, path).select(*SPECS[table].column_names)


@job
def backup_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up employees to a new Avro snapshot and return the snapshot read back."""
    return _backup_and_read(spark, data_dir, "employees")


@job
def backup_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backup_and_read(spark, data_dir, "departments")


@job
def backup_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backup_and_read(spark, data_dir, "jobs")


@job
def backup_all_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Entry point: one new snapshot per table; (table_name, snapshot_name, rows)."""
    root = root or new_run_dir(spark, "backups")
    d = HiringData(spark, data_dir)
    parts = []
    for table in ("departments", "jobs", "employees"):
        name, path = S.backup(spark, getattr(d, table), root, table)
        parts.append(S.read_snapshot(spark, path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(name).alias("snapshot_name"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def restore_from_rows(warehouse: Warehouse, table: str, snapshot_rows: DataFrame) -> bool:
    """Restore ``table`` from snapshot rows; False (table untouched) when missing or invalid."""
    if snapshot_rows.isEmpty():
        return False
    try:
        S.restore(warehouse, SPECS[table], snapshot_rows)
    except S.SnapshotRefused:
        return False
    return True


@job
def restore_employees(spark: SparkSession, data_dir: str,
                      snapshot: str = DEFAULT_RESTORE_SNAPSHOT) -> DataFrame:
    """The employees table after restoring one snapshot held in the backup rows."""
    d = HiringData(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "restore-employees"))
    wh.create("employees")
    wh.append("employees", d.employees)
    rows = d.employee_backups.where(F.col("snapshot_name") == snapshot).drop("snapshot_name")
    restore_from_rows(wh, "employees", rows)
    return wh.read("employees")


@job
def list_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_catalog(HiringData(spark, data_dir).employee_backups)


@job
def validate_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_health(HiringData(spark, data_dir).employee_backups, EMPLOYEES)


@job
def employee_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every employee record in the backups, with the time it held."""
    return S.record_history(HiringData(spark, data_dir).employee_backups, EMPLOYEES)


@job
def recover_employees(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The employees table after its loss: the newest restorable backup and the requests since."""
    data = HiringData(spark, data_dir)
    wh = warehouse or Warehouse(spark, new_run_dir(spark, "recover-employees"))
    return recover(wh, EMPLOYEES, data.employee_backups, data.insert_requests)


@job
def snapshot_diff(spark: SparkSession, data_dir: str, older: str = DEFAULT_DIFF_OLDER,
                  newer: str = DEFAULT_DIFF_NEWER) -> DataFrame:
    rows = HiringData(spark, data_dir).employee_backups
    return S.diff_rows(S.typed_snapshot_rows(rows, older, EMPLOYEES),
                       S.typed_snapshot_rows(rows, newer, EMPLOYEES), EMPLOYEES)


@job
def table_changes_since_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of employees added, removed or changed since its latest snapshot."""
    d = HiringData(spark, data_dir)
    latest = (S.snapshot_catalog(d.employee_backups).where(F.col("table_name") == "employees")
              .orderBy(F.desc("taken_at")).select("snapshot_name").first())
    if latest is None:
        older = S.conform(d.employee_backups.limit(0), EMPLOYEES)
    else:
        older = S.typed_snapshot_rows(d.employee_backups, latest["snapshot_name"], EMPLOYEES)
    return S.diff_rows(older, S.conform(d.employees, EMPLOYEES).distinct(), EMPLOYEES)


@job
def snapshot_hires_by_quarter(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_REPORT_SNAPSHOT,
                              year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    rows = S.typed_snapshot_rows(d.employee_backups, snapshot, EMPLOYEES)
    return R.hires_by_quarter(rows, d.departments, d.jobs, year)
