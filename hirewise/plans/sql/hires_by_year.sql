-- Hires per calendar year (NULL for undated rows) and how many match both dimensions.
SELECT CAST(year(h.datetime) AS INTEGER) AS year,
       count(*) AS hires,
       count(*) FILTER (WHERE d.id IS NOT NULL AND j.id IS NOT NULL) AS joined
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
GROUP BY 1
