-- The quarterly hires report for every year.
SELECT CAST(year(h.datetime) AS INTEGER) AS year, d.department, j.job,
       count(*) FILTER (WHERE quarter(h.datetime) = 1) AS Q1,
       count(*) FILTER (WHERE quarter(h.datetime) = 2) AS Q2,
       count(*) FILTER (WHERE quarter(h.datetime) = 3) AS Q3,
       count(*) FILTER (WHERE quarter(h.datetime) = 4) AS Q4
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE h.datetime IS NOT NULL
GROUP BY 1, 2, 3
