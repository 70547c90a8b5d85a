SELECT year(h.datetime)::INT AS year, month(h.datetime)::INT AS month, d.department, j.job, count(*) AS hires
FROM hired_employees h
JOIN departments d ON d.id = h.department_id
JOIN jobs j ON j.id = h.job_id
WHERE h.datetime IS NOT NULL
GROUP BY ALL
