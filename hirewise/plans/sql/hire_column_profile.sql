-- Rows, NULLs, blank names and distinct values per column of hired_employees.
SELECT 'id' AS "column", count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, count(DISTINCT id) AS distinct_values FROM hired_employees
UNION ALL
SELECT 'name', count(*), count(*) FILTER (WHERE name IS NULL),
       count(*) FILTER (WHERE regexp_matches(name, '^\s*$')), count(DISTINCT name) FROM hired_employees
UNION ALL
SELECT 'datetime', count(*), count(*) FILTER (WHERE datetime IS NULL), 0, count(DISTINCT datetime) FROM hired_employees
UNION ALL
SELECT 'department_id', count(*), count(*) FILTER (WHERE department_id IS NULL), 0, count(DISTINCT department_id) FROM hired_employees
UNION ALL
SELECT 'job_id', count(*), count(*) FILTER (WHERE job_id IS NULL), 0, count(DISTINCT job_id) FROM hired_employees
