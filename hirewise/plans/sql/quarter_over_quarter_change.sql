-- Each known department's hires per calendar quarter against the quarter before.
WITH c AS (
    SELECT h.department_id AS id, CAST(year(h.datetime) AS INTEGER) AS year,
           CAST(quarter(h.datetime) AS INTEGER) AS quarter, count(*) AS hires
    FROM hired_employees h
    WHERE h.datetime IS NOT NULL AND h.department_id IN (SELECT id FROM departments)
    GROUP BY 1, 2, 3
)
SELECT c.id, c.year, c.quarter, c.hires, coalesce(p.hires, 0) AS prev_hires,
       c.hires - coalesce(p.hires, 0) AS change
FROM c LEFT JOIN c p
  ON p.id = c.id AND p.year * 4 + p.quarter = c.year * 4 + c.quarter - 1
