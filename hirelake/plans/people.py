"""Jobs about people and the repair of the tables that describe them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import people
from hirelake.operators.repair import repair_tables
from hirelake.plans.jobs import job
from hirelake.session import new_run_dir
from hirelake.sources.tables import HiringData
from hirelake.warehouse import Warehouse


@job
def duplicate_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who were probably entered more than once under different ids."""
    return people.duplicate_hires(HiringData(spark, data_dir).employees)


@job
def find_person_records(spark: SparkSession, data_dir: str, name: str = "Ortelmo Ferøber") -> DataFrame:
    """Everything held under one person's name, to answer their request for it."""
    d = HiringData(spark, data_dir)
    return people.person_records(name, d.employees, d.employee_backups, d.history_lines, d.insert_requests)


@job
def headcount_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each department's headcount changed between successive backups."""
    d = HiringData(spark, data_dir)
    return people.headcount_movements(d.employee_backups, d.departments)


@job
def repair_star_schema(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The employees with working keys, after the repair of a warehouse; by default one
    that holds the tables of ``data_dir``."""
    if warehouse is None:
        d, warehouse = HiringData(spark, data_dir), Warehouse(spark, new_run_dir(spark, "repair"))
        for table in ("departments", "jobs", "employees"):
            warehouse.append(table, getattr(d, table))
    return repair_tables(warehouse)
