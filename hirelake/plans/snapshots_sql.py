"""Reference SQL for the snapshot reports, in DuckDB's dialect.

Views are named after the tables. ``SNAPSHOT_TIME`` is the expression reading
a backup's ``datetime`` text: ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss`` and
an optional fraction of up to six digits naming a real time; anything else is
null.
"""

SNAPSHOT_TIME = r"""
CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
          AND CAST(substr(datetime, 1, 4) AS INTEGER) >= 1
          AND CAST(substr(datetime, 18, 2) AS INTEGER) < 60
     THEN try(make_timestamp(CAST(substr(datetime, 1, 4) AS BIGINT), CAST(substr(datetime, 6, 2) AS BIGINT),
                             CAST(substr(datetime, 9, 2) AS BIGINT), CAST(substr(datetime, 12, 2) AS BIGINT),
                             CAST(substr(datetime, 15, 2) AS BIGINT), CAST(substr(datetime, 18, 2) AS DOUBLE))
              + to_microseconds(CAST(rpad(coalesce(nullif(substr(datetime, 21), ''), '0'), 6, '0') AS BIGINT)))
END"""


def _typed_snapshot(name: str) -> str:
    return (f"SELECT DISTINCT id, name, {SNAPSHOT_TIME} AS datetime, department_id, job_id "
            f"FROM employee_backups WHERE snapshot_name = '{name}'")


LIST_BACKUPS_SQL = """
SELECT snapshot_name, regexp_extract(snapshot_name, '^(.+)_backup_', 1) AS table_name,
       strptime(regexp_extract(snapshot_name, '_backup_([0-9T-]+)$', 1), '%Y-%m-%dT%H-%M-%S') AS taken_at,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM employee_backups GROUP BY snapshot_name
"""

VALIDATE_BACKUPS_SQL = f"""
WITH per_row AS (
  SELECT snapshot_name, count(*) AS rows,
         count(*) FILTER (WHERE id IS NULL) AS null_ids,
         count(*) FILTER (WHERE id NOT BETWEEN -2147483648 AND 2147483647
                             OR department_id NOT BETWEEN -2147483648 AND 2147483647
                             OR job_id NOT BETWEEN -2147483648 AND 2147483647
                             OR length(name) > 255) AS out_of_range,
         count(*) FILTER (WHERE datetime IS NOT NULL AND ({SNAPSHOT_TIME}) IS NULL) AS bad_datetimes
  FROM employee_backups GROUP BY snapshot_name
), repeats AS (
  SELECT snapshot_name, count(*) AS repeated_ids FROM (
    SELECT snapshot_name, id FROM employee_backups WHERE id IS NOT NULL
    GROUP BY snapshot_name, id HAVING count(*) > 1) GROUP BY snapshot_name
)
SELECT p.snapshot_name, rows, null_ids, coalesce(repeated_ids, 0) AS repeated_ids, out_of_range, bad_datetimes,
       null_ids = 0 AND coalesce(repeated_ids, 0) = 0 AND out_of_range = 0 AS restorable
FROM per_row p LEFT JOIN repeats r USING (snapshot_name)
"""


# Successive snapshots that have a version differ from its own count of them by a constant.
EMPLOYEE_RECORD_HISTORY_SQL = f"""
WITH snapshots AS (
  SELECT snapshot_name, strptime(regexp_extract(snapshot_name, '_backup_([0-9T-]+)$', 1), '%Y-%m-%dT%H-%M-%S') AS taken_at,
         row_number() OVER (ORDER BY taken_at) AS n
  FROM (SELECT DISTINCT snapshot_name FROM employee_backups)
), versions AS (
  SELECT DISTINCT id, name, {SNAPSHOT_TIME} AS hired, department_id, job_id, n
  FROM employee_backups JOIN snapshots USING (snapshot_name)
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY id, name, hired, department_id, job_id ORDER BY n) AS run FROM versions
), spans AS (
  SELECT id, name, hired, department_id, job_id, min(n) AS first, max(n) AS last FROM runs
  GROUP BY id, name, hired, department_id, job_id, run
)
SELECT id, name, hired AS datetime, department_id, job_id, f.taken_at AS valid_from, t.taken_at AS valid_to
FROM spans JOIN snapshots f ON f.n = first LEFT JOIN snapshots t ON t.n = last + 1
"""


def _diff(older: str, newer: str) -> str:
    return f"""
WITH o AS ({older}), n AS ({newer}),
oc AS (SELECT id, count(*) AS c, any_value(o) AS r FROM o GROUP BY id),
nc AS (SELECT id, count(*) AS c, any_value(n) AS r FROM n GROUP BY id)
SELECT coalesce(oc.id, nc.id) AS id,
       CASE WHEN oc.c > 1 OR nc.c > 1 THEN 'ambiguous'
            WHEN oc.id IS NULL THEN 'added'
            WHEN nc.id IS NULL THEN 'removed'
            WHEN oc.r.name IS DISTINCT FROM nc.r.name OR oc.r.datetime IS DISTINCT FROM nc.r.datetime
              OR oc.r.department_id IS DISTINCT FROM nc.r.department_id
              OR oc.r.job_id IS DISTINCT FROM nc.r.job_id THEN 'changed' END AS change
FROM oc FULL OUTER JOIN nc ON oc.id = nc.id
WHERE CASE WHEN oc.c > 1 OR nc.c > 1 THEN TRUE
           WHEN oc.id IS NULL OR nc.id IS NULL THEN TRUE
           ELSE oc.r.name IS DISTINCT FROM nc.r.name OR oc.r.datetime IS DISTINCT FROM nc.r.datetime
             OR oc.r.department_id IS DISTINCT FROM nc.r.department_id
             OR oc.r.job_id IS DISTINCT FROM nc.r.job_id END
"""


SNAPSHOT_DIFF_SQL = _diff(_typed_snapshot("employees_backup_2023-09-30T23-00-03"),
                          _typed_snapshot("employees_backup_2023-12-31T23-00-04"))

TABLE_CHANGES_SINCE_BACKUP_SQL = _diff(
    f"""SELECT DISTINCT id, name, {SNAPSHOT_TIME} AS datetime, department_id, job_id FROM employee_backups
        WHERE snapshot_name = (SELECT max_by(snapshot_name, strptime(regexp_extract(snapshot_name,
              '_backup_([0-9T-]+)$', 1), '%Y-%m-%dT%H-%M-%S')) FROM employee_backups
              WHERE snapshot_name LIKE 'employees\\_backup\\_%' ESCAPE '\\')""",
    "SELECT DISTINCT id, name, datetime, department_id, job_id FROM employees")

SNAPSHOT_HIRES_BY_QUARTER_SQL = f"""
WITH e AS ({_typed_snapshot("employees_backup_2024-01-15T23-00-02")})
SELECT d.department, j.job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS q1_employee_count,
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS q2_employee_count,
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS q3_employee_count,
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS q4_employee_count
FROM e JOIN departments d ON e.department_id = d.id JOIN jobs j ON e.job_id = j.id
WHERE year(e.datetime) = 2021
GROUP BY d.department, j.job
"""

# A backup read back holds exactly the table's rows.
BACKUP_EMPLOYEES_SQL = "SELECT id, name, datetime, department_id, job_id FROM employees"
BACKUP_DEPARTMENTS_SQL = "SELECT id, department FROM departments"
BACKUP_JOBS_SQL = "SELECT id, job FROM jobs"

# Restoring the default snapshot: its typed rows when it exists and every row
# can be stored under a unique key, otherwise the table unchanged.
RESTORE_EMPLOYEES_SQL = f"""
WITH s AS (SELECT * FROM employee_backups WHERE snapshot_name = 'employees_backup_2023-12-31T23-00-04'),
verdict AS (
  SELECT (SELECT count(*) FROM s) = 0
      OR EXISTS (SELECT 1 FROM s WHERE id IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647
                                    OR length(name) > 255)
      OR EXISTS (SELECT id FROM s GROUP BY id HAVING count(*) > 1) AS refused
)
SELECT id, name, {SNAPSHOT_TIME} AS datetime, department_id, job_id FROM s
WHERE NOT (SELECT refused FROM verdict)
UNION ALL
SELECT id, name, datetime, department_id, job_id FROM employees WHERE (SELECT refused FROM verdict)
"""
