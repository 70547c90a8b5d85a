-- 2021 joined hires at four levels: department/job/quarter, department/quarter, quarter, total.
WITH base AS (
    SELECT d.department, j.job, CAST(quarter(h.datetime) AS INTEGER) AS quarter
    FROM hired_employees h
    JOIN departments d ON h.department_id = d.id
    JOIN jobs j ON h.job_id = j.id
    WHERE h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01'
)
SELECT 'department_job_quarter' AS level, department, job, quarter, count(*) AS hires FROM base GROUP BY department, job, quarter
UNION ALL
SELECT 'department_quarter', department, NULL, quarter, count(*) FROM base GROUP BY department, quarter
UNION ALL
SELECT 'quarter', NULL, NULL, quarter, count(*) FROM base GROUP BY quarter
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*) FROM base HAVING count(*) > 0
