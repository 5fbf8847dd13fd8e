"""Typed hiring tables in the session catalog, stored as Parquet under one root.

Jobs append with ``insertInto`` and replace with ``insertInto(overwrite=True)``,
so a table keeps its definition (columns, types, location) across loads and
restores. ``create_hiring_tables`` creates every table the jobs write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.specs import SPECS

# Tables the jobs write besides the three hiring tables.
LOG_TABLES = {
    "rejects": "request_id BIGINT, table_name STRING, pos INT, field STRING, error STRING, record STRING",
    "outcomes": ("request_id BIGINT, table_name STRING, status INT, message STRING, "
                 "inserted BIGINT, rejected BIGINT, skipped BIGINT"),
    "quarantine": ("table_name STRING, file_path STRING, line_no INT, reason STRING, line STRING, "
                   "landed_at TIMESTAMP"),
    "sources": ("table_name STRING, id BIGINT, source STRING, file_path STRING, line_no INT, request_id BIGINT, pos INT"),
    "merged_ids": "table_name STRING, id INT, merged_into INT",
    "loaded_files": ("table_name STRING, file_path STRING, landed_at TIMESTAMP, lines BIGINT, "
                     "loaded BIGINT, quarantined BIGINT"),
}


class Warehouse:
    """A catalog database whose tables live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"hiring_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    @classmethod
    def named(cls, spark: SparkSession, name: str, folder: str | None = None) -> Warehouse:
        """The lasting warehouse ``name`` under ``folder``, by default the session's
        warehouse folder, created when first asked for. Its tables stay after the session;
        one whose catalog doesn't know them yet finds their files again."""
        warehouse = cls(spark, f"{folder or spark.conf.get('spark.sql.warehouse.dir')}/{name}", name)
        warehouse.create_hiring_tables()
        return warehouse

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def ddl(self, table: str) -> str:
        if table in SPECS:
            return SPECS[table].ddl()
        return LOG_TABLES[table]

    def create(self, table: str) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({self.ddl(table)}) "
                       f"USING parquet LOCATION '{self.path(table)}'")

    def create_hiring_tables(self) -> None:
        for table in (*SPECS, *LOG_TABLES):
            self.create(table)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """Current rows. The file listing is refreshed first: a write made from
        another session (a streaming micro-batch runs in a cloned one) does not
        invalidate this session's cached listing."""
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.spark.table(self.name(table))

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        schema = self.spark.table(self.name(table)).schema
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])

    def append(self, table: str, df: DataFrame) -> None:
        self.create(table)
        self._conform(table, df).write.insertInto(self.name(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace every row; the table's definition stays as it is."""
        self.create(table)
        self._conform(table, df).write.insertInto(self.name(table), overwrite=True)
