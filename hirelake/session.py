"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results: wall-clock times are read and
# written in UTC, and JSON objects with a repeated key keep the last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for good plans at scale: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions.
PERFORMANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with long texts go to Python in small batches, so that a worker's memory stays small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # So do the files' columns: rows of a long text's tokens are read and written a few at a time.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in {**REQUIRED_CONF, **PERFORMANCE_CONF}.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "hirelake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings of this library."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**REQUIRED_CONF, **PERFORMANCE_CONF,
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false"}
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Jobs that cut lineage need a checkpoint folder. A cluster must name a
    shared one; only a local-mode session (one machine) without any gets a
    fresh folder of its own."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-checkpoints-"))


def prepare(spark: SparkSession) -> SparkSession:
    """Settings and checkpoint folder for a job run on an existing session."""
    configure(spark)
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Jobs never fall back to a machine-local folder: on a cluster
    such a folder is lost with its executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables and state under the shared root."""
    return f"{checkpoint_root(spark)}/hirelake/{label}-{uuid.uuid4().hex[:12]}"
