-- Departments whose 2021 hires exceed the mean over all 2021 department_id groups.
WITH counts AS (
    SELECT department_id, count(*) AS hired
    FROM hired_employees
    WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
    GROUP BY department_id
)
SELECT d.id, d.department, c.hired
FROM counts c JOIN departments d ON c.department_id = d.id
WHERE c.hired > (SELECT avg(hired) FROM counts)
ORDER BY c.hired DESC, d.id
