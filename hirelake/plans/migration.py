"""Migration jobs over the CSV history lines of a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.jobs import job
from hirelake.operators import migration as M
from hirelake.operators import reports as R
from hirelake.session import new_run_dir
from hirelake.sources.tables import HiringData
from hirelake.specs import DEPARTMENTS, EMPLOYEES, JOBS, SPECS
from hirelake.warehouse import Warehouse


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return HiringData(spark, data_dir).history_lines


def _migrate_one(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, f"migrate-{table}"))
    M.run_migration(wh, _lines(spark, data_dir), SPECS[table])
    return wh.read(table)


@job
def migrate_departments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departments table loaded from its CSV history into an empty table."""
    return _migrate_one(spark, data_dir, "departments")


@job
def migrate_jobs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _migrate_one(spark, data_dir, "jobs")


@job
def migrate_employees_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees table loaded from its CSV history (ids as the database's 32-bit integers)."""
    table = _migrate_one(spark, data_dir, "employees")
    return table.withColumn("id", F.col("id").cast("int"))


def _classified_all(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    parts = [M.classify_lines(lines.where(F.col("table_name") == s.name), s).drop("raw", *s.column_names)
             for s in (DEPARTMENTS, JOBS, EMPLOYEES)]
    return reduce(DataFrame.unionByName, parts)


@job
def migration_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty history line a migration refuses, with the first reason."""
    return M.quarantined(_classified_all(spark, data_dir)).select(
        "table_name", "file_path", "line_no", "reason")


@job
def history_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.file_inventory(_classified_all(spark, data_dir), _lines(spark, data_dir)).select(
        "file_path", "table_name", "landed_at", "lines", "loaded", "quarantined")


@job
def history_field_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    parts = [M.field_failures(lines.where(F.col("table_name") == s.name), s)
             for s in (DEPARTMENTS, JOBS, EMPLOYEES)]
    return reduce(DataFrame.unionByName, parts)


def migrate_all(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Create the tables if needed and migrate the history of all three tables.

    Files already loaded by an earlier run are skipped, so a rerun adds nothing.
    Returns (table_name, loaded, quarantined) for this run.
    """
    warehouse.create_hiring_tables()
    runs = [M.run_migration(warehouse, lines, s) for s in (DEPARTMENTS, JOBS, EMPLOYEES)]
    names = spark.createDataFrame([(s,) for s in ("departments", "jobs", "employees")], "table_name string")
    totals = reduce(DataFrame.unionByName, runs).groupBy("table_name").agg(
        F.sum("loaded").cast("bigint").alias("loaded"), F.sum("quarantined").cast("bigint").alias("quarantined"))
    return (names.join(totals, "table_name", "left")
            .select("table_name", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
                    F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined")))


@job
def migrate_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point: create the tables and migrate every history file in one run."""
    wh = Warehouse(spark, new_run_dir(spark, "migrate-all"))
    return migrate_all(spark, _lines(spark, data_dir), wh)


@job
def history_departments_above_mean(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """The above-the-mean department report over tables migrated from the history."""
    wh = Warehouse(spark, new_run_dir(spark, "migrate-report"))
    lines = _lines(spark, data_dir)
    for spec in (DEPARTMENTS, EMPLOYEES):
        M.run_migration(wh, lines, spec)
    return R.departments_above_mean(wh.read("employees"), wh.read("departments"), year)
