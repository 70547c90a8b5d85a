-- Hires per year, month and department_id over dated rows.
SELECT CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       department_id, count(*) AS hires
FROM hired_employees
WHERE datetime IS NOT NULL
GROUP BY 1, 2, 3
