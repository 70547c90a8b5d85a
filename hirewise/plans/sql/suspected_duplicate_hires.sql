-- Groups of dated, named hires equal in name, time, department_id and job_id.
SELECT min(id) AS first_id, name, datetime, department_id, job_id, count(*) AS copies,
       list(id ORDER BY id) AS ids
FROM hired_employees
WHERE name IS NOT NULL AND datetime IS NOT NULL
GROUP BY name, datetime, department_id, job_id
HAVING count(*) >= 2
