"""The quarterly department-job report kept current over a stream of hires.

New employees rows are filtered to the year, joined to the (static, checked
broadcast) dimensions and counted per stored department and job name; the
aggregation state holds one row per name pair and survives restarts in the
checkpoint, so every row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.times import in_year, quarter_counts
from hirelake.operators.joins import bounded_broadcast

REPORT_SCHEMA = ("department STRING, job STRING, q1_employee_count BIGINT, q2_employee_count BIGINT, "
                 "q3_employee_count BIGINT, q4_employee_count BIGINT")


def hires_by_quarter_stream(employees_stream: DataFrame, departments: DataFrame, jobs: DataFrame,
                            year: int = 2021) -> DataFrame:
    d = bounded_broadcast(departments.select(F.col("id").alias("department_key"), "department"))
    j = bounded_broadcast(jobs.select(F.col("id").alias("job_key"), "job"))
    hires = (employees_stream.where(in_year("datetime", year))
             .join(d, F.col("department_id") == F.col("department_key"))
             .join(j, F.col("job_id") == F.col("job_key")))
    return hires.groupBy("department", "job").agg(*quarter_counts("datetime"))
