-- Row count of each stored table.
SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'jobs', count(*) FROM jobs
UNION ALL SELECT 'hired_employees', count(*) FROM hired_employees
