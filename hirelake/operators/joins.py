"""Dimension joins with a checked broadcast.

Dimensions (departments, jobs) are small, but a broadcast must stay safe if one
ever grows: the row count is measured first and the side is broadcast only
under the bound; above it the join is left to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor (rows). 1,000,000 short rows
# are a few tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``row_limit`` rows, else ``df``."""
    if df.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(df)
    return df


def dimension(df: DataFrame, key: str, name_col: str, prefix: str) -> DataFrame:
    """A dimension renamed for joining: ``<prefix>_key`` and its name column."""
    return df.select(F.col(key).alias(f"{prefix}_key"), F.col(name_col))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the session's cores.

    CPU-heavy per-row work (parsing, validation) runs one task per input
    split; a small input stored as one row group would run in a single task.
    Large inputs already have many splits and are returned unchanged, so no
    shuffle is added where the data is big.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
