"""Reference SQL for the data-quality profiles, in DuckDB's dialect (views named after the tables)."""

# The columns of the six hiring tables, in table order.
TABLE_COLUMNS = {
    "departments": ["id", "department"],
    "jobs": ["id", "job"],
    "employees": ["id", "name", "datetime", "department_id", "job_id"],
    "employee_backups": ["snapshot_name", "id", "name", "datetime", "department_id", "job_id"],
    "history_lines": ["table_name", "file_path", "line_no", "line", "landed_at"],
    "insert_requests": ["request_id", "table_name", "body", "received_at"],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in TABLE_COLUMNS.items() for c in cols)

DUPLICATE_JOB_TITLES_SQL = """
SELECT job, list_sort(list(id)) AS job_ids, count(*) AS id_count
FROM jobs WHERE job IS NOT NULL GROUP BY job HAVING count(*) >= 2
"""

REDELIVERED_REQUESTS_SQL = """
SELECT request_id, count(*) AS deliveries,
       CAST(min(received_at) AS TIMESTAMP) AS first_received, CAST(max(received_at) AS TIMESTAMP) AS last_received
FROM insert_requests GROUP BY request_id HAVING count(*) > 1
"""
