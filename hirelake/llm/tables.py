"""Tables that several operators share: inputs by name, and results kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.session import new_run_dir


ROW_GROUP_BYTES = 16 * 2 ** 20     # what a task that writes a file holds in memory


def kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage and keeps costly columns from being computed twice; an
    executor that is lost takes nothing with it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def split_hot_keys(rows: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Deal the rows of each key into tiles of about ``limit`` rows a side.

    All pairs of a key's rows meet in some tile ``(key, tile_lo, tile_hi)``; a
    key of at most ``limit`` rows has the one tile (0, 0). ``side`` is the block
    a row belongs to, so that a tile of two blocks compares across them only.
    """
    from pyspark.sql import functions as F

    hot = (rows.groupBy(key).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > limit)
           .select(key, F.ceil(F.col("n_rows") / limit).cast("int").alias("n_blocks")))
    blocks = F.coalesce("n_blocks", F.lit(1))
    return (rows.join(hot, key, "left")
            .withColumn("side", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"tile_lo": F.least("side", "other"), "tile_hi": F.greatest("side", "other")})
            .drop("n_blocks", "other"))
