"""Snapshot reports and profiles equal their reference SQL run by DuckDB."""

import pytest

from sql_compare import duck, sort_rows
from hirelake.plans import ingest, profiles, profiles_sql, snapshots, snapshots_sql

CASES = {
    "list_backups": (snapshots.list_backups, snapshots_sql.LIST_BACKUPS_SQL),
    "validate_backups": (snapshots.validate_backups, snapshots_sql.VALIDATE_BACKUPS_SQL),
    "snapshot_diff": (snapshots.snapshot_diff, snapshots_sql.SNAPSHOT_DIFF_SQL),
    "table_changes_since_backup": (snapshots.table_changes_since_backup,
                                   snapshots_sql.TABLE_CHANGES_SINCE_BACKUP_SQL),
    "snapshot_hires_by_quarter": (snapshots.snapshot_hires_by_quarter, snapshots_sql.SNAPSHOT_HIRES_BY_QUARTER_SQL),
    "employee_record_history": (snapshots.employee_record_history, snapshots_sql.EMPLOYEE_RECORD_HISTORY_SQL),
    "column_null_profile": (profiles.column_null_profile, profiles_sql.COLUMN_NULL_PROFILE_SQL),
    "duplicate_job_titles": (profiles.duplicate_job_titles, profiles_sql.DUPLICATE_JOB_TITLES_SQL),
    "redelivered_requests": (ingest.redelivered_requests, profiles_sql.REDELIVERED_REQUESTS_SQL),
    "backup_employees": (snapshots.backup_employees, snapshots_sql.BACKUP_EMPLOYEES_SQL),
    "backup_departments": (snapshots.backup_departments, snapshots_sql.BACKUP_DEPARTMENTS_SQL),
    "backup_jobs": (snapshots.backup_jobs, snapshots_sql.BACKUP_JOBS_SQL),
    "restore_employees": (snapshots.restore_employees, snapshots_sql.RESTORE_EMPLOYEES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name):
    fn, sql = CASES[name]
    got = fn(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert sort_rows(got) == sort_rows(want)
