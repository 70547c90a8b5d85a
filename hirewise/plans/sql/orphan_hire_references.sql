-- Hires whose department_id or job_id is NULL or matches no dimension row, by bad value.
SELECT 'department_id' AS "column", h.department_id AS value, count(*) AS hires, max(h.datetime) AS latest
FROM hired_employees h
WHERE h.department_id IS NULL OR h.department_id NOT IN (SELECT id FROM departments)
GROUP BY h.department_id
UNION ALL
SELECT 'job_id', h.job_id, count(*), max(h.datetime)
FROM hired_employees h
WHERE h.job_id IS NULL OR h.job_id NOT IN (SELECT id FROM jobs)
GROUP BY h.job_id
