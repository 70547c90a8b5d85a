-- Hires of 2021 per department and job name, counted per calendar quarter.
SELECT d.department, j.job,
       count(*) FILTER (WHERE quarter(h.datetime) = 1) AS Q1,
       count(*) FILTER (WHERE quarter(h.datetime) = 2) AS Q2,
       count(*) FILTER (WHERE quarter(h.datetime) = 3) AS Q3,
       count(*) FILTER (WHERE quarter(h.datetime) = 4) AS Q4
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01'
GROUP BY d.department, j.job
ORDER BY d.department NULLS FIRST, j.job NULLS FIRST
