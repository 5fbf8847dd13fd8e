"""Hiring reports, each a lazy DataFrame over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.jobs import job
from hirelake.operators import reports as R
from hirelake.sources.tables import HiringData


@job
def hires_by_quarter(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Hires per department and job name in a year, one count per calendar quarter."""
    d = HiringData(spark, data_dir)
    return R.hires_by_quarter(d.employees, d.departments, d.jobs, year)


@job
def hires_by_quarter_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.hires_by_quarter_all_years(d.employees, d.departments, d.jobs)


@job
def departments_above_mean(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Departments whose hires in the year are strictly above the mean of hiring departments."""
    d = HiringData(spark, data_dir)
    return R.departments_above_mean(d.employees, d.departments, year)


@job
def departments_above_mean_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.departments_above_mean_by_year(d.employees, d.departments)


@job
def hires_per_department(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.hires_per_department(d.employees, d.departments, year)


@job
def department_hire_mean(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.department_hire_mean(d.employees, d.departments, year)


@job
def jobs_above_mean(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.jobs_above_mean(d.employees, d.jobs, year)


@job
def department_hire_share(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.department_hire_share(d.employees, d.departments, year)


@job
def top_jobs_by_hires(spark: SparkSession, data_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.top_jobs_by_hires(d.employees, d.jobs, year, k)


@job
def hires_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hires_by_key_year(HiringData(spark, data_dir).employees, "department_id")


@job
def hires_by_job_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hires_by_key_year(HiringData(spark, data_dir).employees, "job_id")


@job
def orphan_department_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.orphan_keys(d.employees, d.departments, "department_id")


@job
def orphan_job_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.orphan_keys(d.employees, d.jobs, "job_id")


@job
def quarter_matrix(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.quarter_matrix(R.hires_by_quarter(d.employees, d.departments, d.jobs, year, ordered=False))


@job
def quarter_statistics(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.quarter_statistics(R.hires_by_quarter(d.employees, d.departments, d.jobs, year, ordered=False))


@job
def top_role_per_quarter(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.top_role_per_quarter(R.hires_by_quarter(d.employees, d.departments, d.jobs, year, ordered=False))


@job
def hires_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hires_by_month(HiringData(spark, data_dir).employees)


@job
def year_over_year_department_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.year_over_year_department_growth(d.employees, d.departments)


@job
def cumulative_hires_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.cumulative_hires_by_department(d.employees, d.departments)


@job
def first_and_last_hire_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.first_and_last_hire_per_department(HiringData(spark, data_dir).employees)


@job
def hiring_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.hiring_spikes(d.employees, d.departments)


@job
def hires_rollup_department_job(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.hires_rollup_department_job(d.employees, d.departments, d.jobs, year)


@job
def department_job_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-over-quarter hires per department and job name, to show where hiring moved."""
    d = HiringData(spark, data_dir)
    return R.department_job_turnover(d.employees, d.departments, d.jobs)


@job
def forecast_quarterly_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HiringData(spark, data_dir)
    return R.forecast_quarterly_hires(d.employees, d.departments)


@job
def report_csv_export(spark: SparkSession, data_dir: str, year: int = 2021,
                      out_dir: str | None = None) -> DataFrame:
    """Export the above-the-mean report as CSV with a header; return it read back."""
    from hirelake.session import new_run_dir
    from hirelake.sources.csv_files import read_csv, write_csv

    path = out_dir or f"{new_run_dir(spark, 'report-export')}/departments_above_mean"
    d = HiringData(spark, data_dir)
    report = R.departments_above_mean(d.employees, d.departments, year)
    write_csv(report, path)
    counted = report.columns[-1]
    return read_csv(spark, path, report.withColumn(counted, report[counted].cast("int")).schema)
