-- Rows of the two 2021 reports that hold a NULL name.
WITH q AS (
    SELECT d.department, j.job
    FROM hired_employees h
    JOIN departments d ON h.department_id = d.id
    JOIN jobs j ON h.job_id = j.id
    WHERE h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01'
    GROUP BY d.department, j.job
), counts AS (
    SELECT department_id, count(*) AS hired
    FROM hired_employees
    WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
    GROUP BY department_id
), a AS (
    SELECT d.department FROM counts c JOIN departments d ON c.department_id = d.id
    WHERE c.hired > (SELECT avg(hired) FROM counts)
)
SELECT 'quarterly_hires' AS report, department, job,
       CASE WHEN department IS NULL THEN 'department' ELSE 'job' END AS "column"
FROM q WHERE department IS NULL OR job IS NULL
UNION ALL
SELECT 'departments_above_average', department, CAST(NULL AS VARCHAR), 'department'
FROM a WHERE department IS NULL
