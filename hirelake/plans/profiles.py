"""Data-quality and approximate-summary jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.jobs import job
from hirelake.operators import profiles as P
from hirelake.operators import reports as R
from hirelake.sources.tables import HIRING_TABLES, HiringData


@job
def duplicate_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_job_titles(HiringData(spark, data_dir).jobs)


@job
def dimension_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return P.dimension_name_collisions(d.departments, d.jobs)


@job
def job_title_families(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return P.job_title_families(d.jobs, d.employees, year)


@job
def invalid_employee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.invalid_employee_names(HiringData(spark, data_dir).employees)


@job
def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return P.column_null_profile({t: getattr(d, t) for t in HIRING_TABLES})


@job
def employee_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return P.employee_quality_summary(d.employees, d.departments, d.jobs)


@job
def approx_distinct_names_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_names_per_department(HiringData(spark, data_dir).employees)


@job
def approx_quarter_quartiles(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return P.approx_quarter_quartiles(R.hires_by_quarter(d.employees, d.departments, d.jobs, year, ordered=False))


@job
def approx_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_top_jobs(HiringData(spark, data_dir).employees)
