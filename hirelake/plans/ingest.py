"""Ingest jobs over the insert requests of a data folder.

The read-only jobs (decoding, validation, conflicts, outcomes) return lazy
plans. The ingest jobs write: they create a warehouse under the session's
checkpoint folder, load the given table into it as the starting state, apply
the requests, and return the table afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.jobs import job
from hirelake.operators import reports as R
from hirelake.operators.ingest import IngestPlan, plan_ingest, record_checks, run_ingest
from hirelake.operators.validation import column_violations as _violations
from hirelake.operators.validation import key_conflicts, validate_all, validate_elements
from hirelake.session import new_run_dir
from hirelake.sources import requests as Q
from hirelake.sources.tables import HiringData, read_table
from hirelake.specs import DEPARTMENTS, EMPLOYEES, JOBS, SPECS, TableSpec
from hirelake.warehouse import Warehouse


def _elements(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    reqs = HiringData(spark, data_dir).insert_requests
    if table:
        reqs = reqs.where(F.col("table_name") == table)
    return Q.request_elements(Q.parse_bodies(Q.distinct_requests(reqs)))


@job
def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each distinct request with a valid body."""
    return Q.decode_requests(HiringData(spark, data_dir).insert_requests)


def _validate(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return validate_elements(_elements(spark, data_dir, spec.name), spec).select("request_id", "pos", "error")


@job
def validate_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First validation error (or null) of every employee record."""
    return _validate(spark, data_dir, EMPLOYEES)


@job
def validate_department_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validate(spark, data_dir, DEPARTMENTS)


@job
def validate_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validate(spark, data_dir, JOBS)


@job
def employee_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employee records whose id repeats in its request or exists in employees."""
    work = new_run_dir(spark, "key-conflicts")
    record_checks(HiringData(spark, data_dir).insert_requests, [EMPLOYEES]).write.parquet(work)
    validated = spark.read.parquet(work).where("is_object")
    return key_conflicts(validated, HiringData(spark, data_dir).employees)


@job
def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _violations(validate_all(_elements(spark, data_dir)))


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    d = HiringData(spark, data_dir)
    return {name: getattr(d, name) for name in SPECS}


def _plan(spark: SparkSession, data_dir: str) -> IngestPlan:
    return plan_ingest(HiringData(spark, data_dir).insert_requests, _tables(spark, data_dir), new_run_dir(spark, "ingest-plan"))


@job
def resolve_request_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request with a valid body commits under one-at-a-time processing."""
    return _plan(spark, data_dir).decisions.select("request_id", "table_name", "accepted")


@job
def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).outcomes()


@job
def request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status code and JSON body that the caller of each request receives."""
    return _plan(spark, data_dir).responses()


@job
def request_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records at fault in each failed request, and which request had taken their ids."""
    return _plan(spark, data_dir).failure_causes(_tables(spark, data_dir))


@job
def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of first delivery, how long requests waited for their outcome, in seconds."""
    data = HiringData(spark, data_dir)
    arrived = data.insert_requests.groupBy("request_id").agg(F.min("received_at").alias("arrived"))
    log = read_table(spark, data_dir, "request_processing")
    finished = log.groupBy("request_id").agg(F.min("processed_at").alias("finished"))
    # Whole microseconds, so that sums are exact in any order.
    wait = F.unix_micros("finished") - F.unix_micros("arrived")
    return (arrived.join(finished, "request_id", "left").withColumn("wait", wait)
            .groupBy(F.date_trunc("hour", "arrived").alias("hour")).agg(
                F.count(F.lit(1)).alias("requests"), F.count_if(F.col("wait").isNull()).alias("unfinished"),
                (F.sum("wait") / F.count("wait") / 1e6).alias("mean_wait"),
                (F.median("wait") / 1e6).alias("median_wait"), (F.max("wait") / 1e6).alias("max_wait")))


INGEST_LAG_BY_HOUR_SQL = """
WITH arrived AS (SELECT request_id, min(received_at) AS arrived FROM insert_requests GROUP BY request_id),
     finished AS (SELECT request_id, min(processed_at) AS finished FROM request_processing GROUP BY request_id),
     waits AS (SELECT CAST(date_trunc('hour', arrived) AS TIMESTAMP) AS hour,
                      epoch_us(finished) - epoch_us(arrived) AS wait
               FROM arrived LEFT JOIN finished USING (request_id))
SELECT hour, count(*) AS requests, count(*) - count(wait) AS unfinished,
       sum(wait) / count(wait) / 1e6 AS mean_wait, median(wait) / 1e6 AS median_wait, max(wait) / 1e6 AS max_wait
FROM waits GROUP BY hour
"""


@job
def request_rejects(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every invalid record with its failing field and reason, appended to a rejects table."""
    wh = warehouse or Warehouse(spark, new_run_dir(spark, "rejects"))
    wh.create("rejects")
    rejects = (validate_all(_elements(spark, data_dir)).where(F.col("error").isNotNull())
               .select("request_id", "table_name", "pos", "field", "error", "record"))
    wh.append("rejects", rejects)
    return wh.read("rejects")


@job
def rejects_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = validate_all(_elements(spark, data_dir)).where(F.col("error").isNotNull())
    return rejects.groupBy("table_name", "error", "field").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("request_id").alias("requests"))


@job
def reject_samples_per_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, failing field and error: how many records fail so, and the first of them.

    The example is the failing record with the smallest (request_id, pos), as
    JSON, so a triage of a new client bug starts from one concrete payload.
    ``min_by`` combines map-side, so one very common error costs no more than
    a rare one.
    """
    rejects = validate_all(_elements(spark, data_dir)).where(F.col("error").isNotNull())
    first = F.min_by(F.struct("request_id", "pos", "record"),
                     F.struct("request_id", "pos"))
    return (rejects.groupBy("table_name", "field", "error")
            .agg(F.count(F.lit(1)).alias("rejects"), first.alias("first"))
            .select("table_name", "field", "error", "rejects",
                    F.col("first.request_id").alias("example_request_id"),
                    F.col("first.pos").alias("example_pos"),
                    F.col("first.record").alias("example_record")))


def _ingest_one(spark: SparkSession, data_dir: str, table: str,
                warehouse: Warehouse | None = None, work_dir: str | None = None) -> DataFrame:
    """``work_dir`` names the work folder of an earlier run that is to be resumed."""
    wh = warehouse or Warehouse(spark, new_run_dir(spark, f"ingest-{table}"))
    if not wh.exists(table):
        wh.create(table)
        wh.append(table, getattr(HiringData(spark, data_dir), table))
    run_ingest(wh, HiringData(spark, data_dir).insert_requests, work_dir or new_run_dir(spark, "ingest-work"), [table])
    return wh.read(table)


@job
def ingest_employee_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees table after applying every employee insert request."""
    return _ingest_one(spark, data_dir, "employees")


@job
def ingest_department_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "departments")


@job
def ingest_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "jobs")


@job
def hires_by_quarter_after_ingest(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """The quarterly report over employees after all employee requests are applied."""
    d = HiringData(spark, data_dir)
    employees = _ingest_one(spark, data_dir, "employees")
    return R.hires_by_quarter(employees, d.departments, d.jobs, year)


@job
def redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.redelivered_requests(HiringData(spark, data_dir).insert_requests)


@job
def request_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.request_sizes(HiringData(spark, data_dir).insert_requests)


@job
def request_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.request_volume_by_hour(HiringData(spark, data_dir).insert_requests)


