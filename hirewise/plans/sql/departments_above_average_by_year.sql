-- Departments above their year's mean of department_id group counts, for every year.
WITH counts AS (
    SELECT CAST(year(datetime) AS INTEGER) AS year, department_id, count(*) AS hired
    FROM hired_employees
    WHERE datetime IS NOT NULL
    GROUP BY 1, 2
), means AS (
    SELECT year, avg(hired) AS mean FROM counts GROUP BY year
)
SELECT c.year, d.id, d.department, c.hired
FROM counts c
JOIN means m ON c.year = m.year
JOIN departments d ON c.department_id = d.id
WHERE c.hired > m.mean
