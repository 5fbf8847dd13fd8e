"""Each report equals its reference SQL run by DuckDB over the same Parquet files."""

import pytest

from sql_compare import duck, sort_rows
from hirelake.plans import reports, reports_sql

CASES = {
    "hires_by_quarter": reports_sql.HIRES_BY_QUARTER_SQL,
    "departments_above_mean": reports_sql.DEPARTMENTS_ABOVE_MEAN_SQL,
    "hires_per_department": reports_sql.HIRES_PER_DEPARTMENT_SQL,
    "department_hire_mean": reports_sql.DEPARTMENT_HIRE_MEAN_SQL,
    "hires_by_department_year": reports_sql.HIRES_BY_DEPARTMENT_YEAR_SQL,
    "hires_by_job_year": reports_sql.HIRES_BY_JOB_YEAR_SQL,
    "orphan_department_keys": reports_sql.ORPHAN_DEPARTMENT_KEYS_SQL,
    "orphan_job_keys": reports_sql.ORPHAN_JOB_KEYS_SQL,
    "quarter_matrix": reports_sql.QUARTER_MATRIX_SQL,
    "quarter_statistics": reports_sql.QUARTER_STATISTICS_SQL,
    "top_role_per_quarter": reports_sql.TOP_ROLE_PER_QUARTER_SQL,
    "hires_by_quarter_all_years": reports_sql.HIRES_BY_QUARTER_ALL_YEARS_SQL,
    "departments_above_mean_by_year": reports_sql.DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL,
    "jobs_above_mean": reports_sql.JOBS_ABOVE_MEAN_SQL,
    "hires_by_month": reports_sql.HIRES_BY_MONTH_SQL,
    "year_over_year_department_growth": reports_sql.YEAR_OVER_YEAR_DEPARTMENT_GROWTH_SQL,
    "cumulative_hires_by_department": reports_sql.CUMULATIVE_HIRES_BY_DEPARTMENT_SQL,
    "department_hire_share": reports_sql.DEPARTMENT_HIRE_SHARE_SQL,
    "top_jobs_by_hires": reports_sql.TOP_JOBS_BY_HIRES_SQL,
    "department_job_turnover": reports_sql.DEPARTMENT_JOB_TURNOVER_SQL,
    "first_and_last_hire_per_department": reports_sql.FIRST_AND_LAST_HIRE_PER_DEPARTMENT_SQL,
    "hiring_spikes": reports_sql.HIRING_SPIKES_SQL,
    "hires_rollup_department_job": reports_sql.HIRES_ROLLUP_DEPARTMENT_JOB_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, name):
    got = getattr(reports, name)(spark, data_dir).collect()
    want = duck(data_dir).execute(CASES[name]).fetchall()
    assert sort_rows(got) == sort_rows(want)


@pytest.mark.parametrize("name", ["hires_by_quarter", "hires_by_department_year", "hires_by_job_year"])
def test_report_order(spark, data_dir, name):
    got = [tuple(r)[:2] for r in getattr(reports, name)(spark, data_dir).collect()]

    def nulls_last(t):
        return [(x is None, x if x is not None else 0) for x in t]
    assert got == sorted(got, key=nulls_last)


def test_above_mean_order(spark, data_dir):
    counts = [r["department_employee_count"] for r in reports.departments_above_mean(spark, data_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_csv_export_round_trip(spark, data_dir):
    back = reports.report_csv_export(spark, data_dir)
    assert [f.dataType.simpleString() for f in back.schema] == ["int", "string", "int"]
    assert sort_rows(back.collect()) == sort_rows(reports.departments_above_mean(spark, data_dir).collect())
