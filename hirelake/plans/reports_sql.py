"""Reference SQL for the hiring reports, in DuckDB's dialect.

Each constant states, as plain SQL over views named after the tables, what the
report of the same name in ``hirelake.plans.reports`` returns for the default
year 2021. The test suite runs both and compares them.
"""

HIRES_BY_QUARTER_SQL = """
SELECT d.department, j.job,
       CAST(count(*) FILTER (WHERE quarter(e.datetime) = 1) AS BIGINT) AS q1_employee_count,
       CAST(count(*) FILTER (WHERE quarter(e.datetime) = 2) AS BIGINT) AS q2_employee_count,
       CAST(count(*) FILTER (WHERE quarter(e.datetime) = 3) AS BIGINT) AS q3_employee_count,
       CAST(count(*) FILTER (WHERE quarter(e.datetime) = 4) AS BIGINT) AS q4_employee_count
FROM employees e
JOIN departments d ON e.department_id = d.id
JOIN jobs j ON e.job_id = j.id
WHERE year(e.datetime) = 2021
GROUP BY d.department, j.job
ORDER BY d.department NULLS LAST, j.job NULLS LAST
"""

HIRES_PER_DEPARTMENT_SQL = """
SELECT d.id AS department_id, d.department, count(*) AS department_employee_count
FROM employees e JOIN departments d ON e.department_id = d.id
WHERE year(e.datetime) = 2021
GROUP BY d.id, d.department
"""

DEPARTMENT_HIRE_MEAN_SQL = f"""
SELECT count(*) AS departments, CAST(coalesce(sum(department_employee_count), 0) AS BIGINT) AS hires,
       avg(department_employee_count) AS mean_employee_count
FROM ({HIRES_PER_DEPARTMENT_SQL})
"""

DEPARTMENTS_ABOVE_MEAN_SQL = f"""
WITH c AS ({HIRES_PER_DEPARTMENT_SQL})
SELECT department_id, department, department_employee_count
FROM c
WHERE department_employee_count > (SELECT avg(department_employee_count) FROM c)
ORDER BY department_employee_count DESC, department_id
"""

HIRES_BY_DEPARTMENT_YEAR_SQL = """
SELECT department_id, CAST(year(datetime) AS INTEGER) AS year, count(*) AS count
FROM employees GROUP BY ALL ORDER BY department_id NULLS LAST, year NULLS LAST
"""

HIRES_BY_JOB_YEAR_SQL = """
SELECT job_id, CAST(year(datetime) AS INTEGER) AS year, count(*) AS count
FROM employees GROUP BY ALL ORDER BY job_id NULLS LAST, year NULLS LAST
"""

ORPHAN_DEPARTMENT_KEYS_SQL = """
SELECT department_id, CAST(year(datetime) AS INTEGER) AS year, count(*) AS count
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = e.department_id)
GROUP BY ALL
"""

ORPHAN_JOB_KEYS_SQL = """
SELECT job_id, CAST(year(datetime) AS INTEGER) AS year, count(*) AS count
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = e.job_id)
GROUP BY ALL
"""

QUARTER_MATRIX_SQL = f"""
SELECT department || '-' || job AS label,
       q1_employee_count, q2_employee_count, q3_employee_count, q4_employee_count
FROM ({HIRES_BY_QUARTER_SQL})
"""

QUARTER_STATISTICS_SQL = f"""
WITH r AS ({HIRES_BY_QUARTER_SQL}),
long AS (
  UNPIVOT r ON q1_employee_count, q2_employee_count, q3_employee_count, q4_employee_count
  INTO NAME col VALUE v
),
cols AS (SELECT * FROM (VALUES ('q1_employee_count'), ('q2_employee_count'),
                               ('q3_employee_count'), ('q4_employee_count')) t(col))
SELECT cols.col AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS DOUBLE) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       CAST(max(v) AS DOUBLE) AS max
FROM cols LEFT JOIN long ON long.col = cols.col
GROUP BY cols.col
"""

TOP_ROLE_PER_QUARTER_SQL = f"""
WITH r AS ({HIRES_BY_QUARTER_SQL}),
long AS (
  SELECT 1 AS quarter, department, job, q1_employee_count AS count FROM r
  UNION ALL SELECT 2, department, job, q2_employee_count FROM r
  UNION ALL SELECT 3, department, job, q3_employee_count FROM r
  UNION ALL SELECT 4, department, job, q4_employee_count FROM r
)
SELECT quarter, department, job, count FROM long l
WHERE count > 0 AND count = (SELECT max(count) FROM long m WHERE m.quarter = l.quarter)
"""

HIRES_BY_QUARTER_ALL_YEARS_SQL = """
SELECT CAST(year(e.datetime) AS INTEGER) AS year, d.department, j.job,
       count(*) FILTER (WHERE quarter(e.datetime) = 1) AS q1_employee_count,
       count(*) FILTER (WHERE quarter(e.datetime) = 2) AS q2_employee_count,
       count(*) FILTER (WHERE quarter(e.datetime) = 3) AS q3_employee_count,
       count(*) FILTER (WHERE quarter(e.datetime) = 4) AS q4_employee_count
FROM employees e
JOIN departments d ON e.department_id = d.id
JOIN jobs j ON e.job_id = j.id
WHERE e.datetime IS NOT NULL
GROUP BY ALL
"""

DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL = """
WITH c AS (
  SELECT CAST(year(e.datetime) AS INTEGER) AS year, d.id AS department_id, d.department,
         count(*) AS department_employee_count
  FROM employees e JOIN departments d ON e.department_id = d.id
  WHERE e.datetime IS NOT NULL GROUP BY ALL
), m AS (SELECT year, avg(department_employee_count) AS mean_employee_count FROM c GROUP BY year)
SELECT c.year, department_id, department, department_employee_count, mean_employee_count
FROM c JOIN m USING (year) WHERE department_employee_count > mean_employee_count
"""

JOBS_ABOVE_MEAN_SQL = """
WITH c AS (
  SELECT j.id AS job_id, j.job, count(*) AS job_employee_count
  FROM employees e JOIN jobs j ON e.job_id = j.id
  WHERE year(e.datetime) = 2021 GROUP BY ALL
)
SELECT * FROM c WHERE job_employee_count > (SELECT avg(job_employee_count) FROM c)
"""

HIRES_BY_MONTH_SQL = """
SELECT CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month, count(*) AS hires
FROM employees WHERE datetime IS NOT NULL GROUP BY ALL
"""

YEAR_OVER_YEAR_DEPARTMENT_GROWTH_SQL = """
WITH c AS (
  SELECT e.department_id, CAST(year(e.datetime) AS INTEGER) AS year, count(*) AS hires
  FROM employees e JOIN departments d ON e.department_id = d.id
  WHERE e.datetime IS NOT NULL GROUP BY ALL
)
SELECT c.department_id, c.year, c.hires, coalesce(p.hires, 0) AS prev_hires,
       CASE WHEN coalesce(p.hires, 0) = 0 THEN NULL
            ELSE (c.hires - p.hires) / CAST(p.hires AS DOUBLE) END AS growth
FROM c LEFT JOIN c p ON p.department_id = c.department_id AND p.year = c.year - 1
"""

CUMULATIVE_HIRES_BY_DEPARTMENT_SQL = """
WITH m AS (
  SELECT e.department_id, CAST(year(e.datetime) AS INTEGER) AS year,
         CAST(month(e.datetime) AS INTEGER) AS month, count(*) AS hires
  FROM employees e JOIN departments d ON e.department_id = d.id
  WHERE e.datetime IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(hires) OVER (PARTITION BY department_id ORDER BY year, month) AS BIGINT) AS cumulative_hires
FROM m
"""

DEPARTMENT_HIRE_SHARE_SQL = f"""
WITH c AS ({HIRES_PER_DEPARTMENT_SQL})
SELECT department_id, department, department_employee_count AS hires,
       department_employee_count / (SELECT CAST(sum(department_employee_count) AS DOUBLE) FROM c) AS share
FROM c
"""

TOP_JOBS_BY_HIRES_SQL = """
WITH c AS (
  SELECT j.id AS job_id, j.job, count(*) AS hires
  FROM employees e JOIN jobs j ON e.job_id = j.id
  WHERE year(e.datetime) = 2021 GROUP BY ALL
), r AS (SELECT *, CAST(rank() OVER (ORDER BY hires DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

FIRST_AND_LAST_HIRE_PER_DEPARTMENT_SQL = """
SELECT department_id, count(*) AS hires, min(datetime) AS first_hire, max(datetime) AS last_hire,
       count(*) FILTER (WHERE datetime IS NULL) AS timeless
FROM employees GROUP BY department_id
"""

HIRING_SPIKES_SQL = """
WITH daily AS (
  SELECT e.department_id, CAST(e.datetime AS DATE) AS day, count(*) AS hires
  FROM employees e JOIN departments d ON e.department_id = d.id
  WHERE e.datetime IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT department_id, avg(hires) AS mean, stddev_pop(hires) AS sd FROM daily GROUP BY ALL
)
SELECT department_id, day, hires, mean, sd FROM daily JOIN usual USING (department_id)
WHERE hires > mean + 3 * sd
"""

HIRES_ROLLUP_DEPARTMENT_JOB_SQL = """
WITH h AS (
  SELECT d.department, j.job FROM employees e
  JOIN departments d ON e.department_id = d.id JOIN jobs j ON e.job_id = j.id
  WHERE year(e.datetime) = 2021
)
SELECT CASE grouping(department, job) WHEN 0 THEN 'pair' WHEN 1 THEN 'department' ELSE 'all' END AS level,
       department, job, count(*) AS hires
FROM h GROUP BY ROLLUP (department, job)
"""

DEPARTMENT_JOB_TURNOVER_SQL = """
WITH named AS (
    SELECT d.department, j.job, year(e.datetime) * 4 + quarter(e.datetime) - 1 AS t, count(*) AS hires
    FROM employees e
    JOIN departments d ON e.department_id = d.id
    JOIN jobs j ON e.job_id = j.id
    WHERE e.datetime IS NOT NULL
    GROUP BY d.department, j.job, t
), bounds AS (
    SELECT department, job, min(t) AS t0, max(t) AS t1 FROM named GROUP BY department, job
), spans AS (
    SELECT department, job, unnest(range(t0, t1 + 1)) AS t FROM bounds
)
SELECT s.department, s.job, CAST(s.t // 4 AS INTEGER) AS year, CAST(s.t % 4 + 1 AS INTEGER) AS quarter,
       CAST(coalesce(n.hires, 0) AS BIGINT) AS hires,
       CAST(coalesce(p.hires, 0) AS BIGINT) AS prev_hires,
       CAST(coalesce(n.hires, 0) - coalesce(p.hires, 0) AS BIGINT) AS change
FROM spans s
LEFT JOIN named n ON n.department IS NOT DISTINCT FROM s.department
                 AND n.job IS NOT DISTINCT FROM s.job AND n.t = s.t
LEFT JOIN named p ON p.department IS NOT DISTINCT FROM s.department
                 AND p.job IS NOT DISTINCT FROM s.job AND p.t = s.t - 1
"""
