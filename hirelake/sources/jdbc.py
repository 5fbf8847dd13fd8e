"""Tables held in an external relational database, over JDBC.

Reads split the table into ranges of its integer key so many tasks read in
parallel; a replace truncates the table and inserts, which keeps the table's
definition (columns, keys, grants) instead of dropping and recreating it.
Check a snapshot completely before replacing: the database sees a truncate
followed by inserts, not one atomic swap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              key: str = "id", partitions: int = 64) -> DataFrame:
    """Read ``table`` in ``partitions`` key ranges between its smallest and largest key."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=properties)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    rows.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def replace_jdbc(rows: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    """Replace every row of ``table``, keeping its definition (truncate, then insert)."""
    (rows.write.option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, table, mode="overwrite", properties=properties))


def restore_over_jdbc(conformed_snapshot: DataFrame, url: str, table: str, properties: dict,
                      column_types: dict[str, str]) -> None:
    """Write a checked, typed snapshot into a database table, casting to its column types."""
    replace_jdbc(conformed_snapshot.select(*[F.col(c).cast(t).alias(c) for c, t in column_types.items()]),
                 url, table, properties)
