"""Jobs on a lasting warehouse that holds everything the company has sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.loading import current_run, load_history_and_requests, load_warehouse
from hirelake.plans.jobs import job
from hirelake.session import new_run_dir
from hirelake.sources.history import read_landed_lines
from hirelake.sources.tables import HiringData
from hirelake.warehouse import Warehouse


@job
def load_hiring_warehouse(spark: SparkSession, data_dir: str, name: str, history_dir: str, folder: str | None = None) -> DataFrame:
    """Load the warehouse ``name`` from the CSV files under ``history_dir``/landing and the
    insert requests of ``data_dir``, and back it up; again later, it takes only what is new."""
    warehouse = Warehouse.named(spark, name, folder)
    return load_warehouse(warehouse, lambda table: read_landed_lines(spark, history_dir, table), HiringData(spark, data_dir).insert_requests)


@job
def trace_employee_source(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The history line or the request record that each employee of the loaded warehouse came from."""
    data = HiringData(spark, data_dir)
    wh = warehouse or Warehouse(spark, new_run_dir(spark, "trace-employees"))
    wh.create_hiring_tables()
    load_history_and_requests(wh, lambda table: data.history_lines, data.insert_requests, current_run(wh))
    return wh.read("sources").where("table_name = 'employees'").selectExpr(
        "cast(id AS int) AS id", "source", "file_path", "line_no", "request_id", "pos")
