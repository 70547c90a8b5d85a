-- The five joined hires with the smallest ids.
SELECT h.id, h.name, d.department, j.job
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
ORDER BY h.id
LIMIT 5
