-- Monthly hires per known department with the running total.
WITH m AS (
    SELECT h.department_id, CAST(year(h.datetime) AS INTEGER) AS year,
           CAST(month(h.datetime) AS INTEGER) AS month, count(*) AS hires
    FROM hired_employees h
    WHERE h.datetime IS NOT NULL AND h.department_id IN (SELECT id FROM departments)
    GROUP BY 1, 2, 3
)
SELECT department_id, year, month, hires,
       CAST(sum(hires) OVER (PARTITION BY department_id ORDER BY year, month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM m
