-- Hires of 2021 per department_id, NULL and unknown ids included.
SELECT department_id, count(*) AS hired
FROM hired_employees
WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
GROUP BY department_id
