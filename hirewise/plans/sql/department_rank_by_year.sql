-- Dense rank of known departments by hires within each year.
WITH c AS (
    SELECT CAST(year(h.datetime) AS INTEGER) AS year, h.department_id AS id, count(*) AS hires
    FROM hired_employees h
    WHERE h.datetime IS NOT NULL AND h.department_id IN (SELECT id FROM departments)
    GROUP BY 1, 2
)
SELECT c.year, c.id, d.department, c.hires,
       CAST(dense_rank() OVER (PARTITION BY c.year ORDER BY c.hires DESC) AS INTEGER) AS rank
FROM c JOIN departments d ON c.id = d.id
