"""Repair of the hiring tables so that departments and jobs are unique and every key leads to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import normalized_name
from hirelake.operators.components import saved

DIMENSIONS = {"department_id": ("departments", "department"), "job_id": ("jobs", "job")}


def merged_ids(dimension: DataFrame, name: str) -> DataFrame:
    """``id, merged_into`` for each row whose name a row with a lower id has too, up to
    case, spacing and Unicode form. Rows without a name stay as they are."""
    named = dimension.where(F.col(name).isNotNull()).select("id", normalized_name(name).alias("same"))
    lowest = named.groupBy("same").agg(F.min("id").alias("merged_into"))
    return named.join(lowest, "same").where("id != merged_into").select("id", "merged_into")


def repair_tables(warehouse) -> DataFrame:
    """Merge equal departments and jobs of ``warehouse``, point employees to the rows that
    stay, and add a nameless row for each key that leads nowhere.

    The table ``merged_ids`` notes which id went into which. All new rows are written to a
    work folder before any table is replaced. Employees are replaced last, and a repair that
    was stopped can be run again: what was noted in ``merged_ids`` is applied as well.
    Returns the employees with the names their keys lead to.
    """
    for table in ("departments", "jobs", "employees", "merged_ids"):
        warehouse.create(table)
    employees, repaired, noted = warehouse.read("employees"), {}, warehouse.read("merged_ids")
    for key, (table, name) in DIMENSIONS.items():
        rows = warehouse.read(table)
        merged = saved(merged_ids(rows, name), f"merged-{table}")
        earlier = noted.where(F.col("table_name") == table).select("id", "merged_into").join(rows, "id", "left_anti").distinct()
        moves = merged.union(earlier).select(F.col("id").alias(key), "merged_into")
        employees = employees.join(moves, key, "left").withColumn(key, F.coalesce("merged_into", key)).drop("merged_into")
        repaired[table] = (rows.join(merged, "id", "left_anti"), merged)
    employees = saved(employees, "repaired-employees")
    for key, (table, name) in DIMENSIONS.items():
        rows, merged = repaired[table]
        unknown = employees.select(F.col(key).alias("id")).where("id is not null").distinct().join(rows, "id", "left_anti")
        rows = saved(rows.unionByName(unknown, allowMissingColumns=True), f"repaired-{table}")
        warehouse.append("merged_ids", merged.select(F.lit(table).alias("table_name"), "id", "merged_into"))
        warehouse.replace(table, rows)
    warehouse.replace("employees", employees)
    return with_names(warehouse)


def with_names(warehouse) -> DataFrame:
    """The employees' ids and keys with the names that these lead to."""
    rows = warehouse.read("employees")
    for key, (table, name) in DIMENSIONS.items():
        rows = rows.join(warehouse.read(table).select(F.col("id").alias(key), name), key, "left")
    return rows.select("id", "department_id", "department", "job_id", "job")
