-- Each known department's hires per year against the calendar year before.
WITH c AS (
    SELECT h.department_id AS id, CAST(year(h.datetime) AS INTEGER) AS year, count(*) AS hires
    FROM hired_employees h
    WHERE h.datetime IS NOT NULL AND h.department_id IN (SELECT id FROM departments)
    GROUP BY 1, 2
)
SELECT c.id, c.year, c.hires, coalesce(p.hires, 0) AS prev_hires,
       CASE WHEN coalesce(p.hires, 0) = 0 THEN NULL
            ELSE CAST(c.hires - p.hires AS DOUBLE) / p.hires END AS growth
FROM c LEFT JOIN c p ON p.id = c.id AND p.year = c.year - 1
