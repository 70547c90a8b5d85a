-- Each department's 2021 hires and their share of all 2021 hires.
WITH y AS (
    SELECT department_id FROM hired_employees
    WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
)
SELECT d.id, d.department, count(*) AS hired,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM y) AS share
FROM y JOIN departments d ON y.department_id = d.id
GROUP BY d.id, d.department
