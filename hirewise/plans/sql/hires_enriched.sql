-- Every hire whose department and job both match, with their names.
SELECT h.id, h.name, h.datetime, h.department_id, d.department, h.job_id, j.job
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
