"""Reading the hiring tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HIRING_TABLES = ("departments", "jobs", "employees", "employee_backups",
                 "history_lines", "insert_requests")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; filters and projections
    applied later are pushed into the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class HiringData:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in HIRING_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
