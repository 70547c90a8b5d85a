-- Least-squares trend of quarterly hires 2018Q1..2023Q4 per department, forecast for 2024Q1.
WITH q AS (
    SELECT h.department_id AS id,
           (year(h.datetime) - 2018) * 4 + quarter(h.datetime) - 1 AS t,
           count(*) AS y
    FROM hired_employees h
    WHERE h.datetime >= TIMESTAMP '2018-01-01' AND h.datetime < TIMESTAMP '2024-01-01'
      AND h.department_id IN (SELECT id FROM departments)
    GROUP BY 1, 2
), grid AS (
    SELECT i.id, t.t, coalesce(q.y, 0) AS y
    FROM (SELECT id FROM q GROUP BY id HAVING count(*) >= 4) i
    CROSS JOIN range(0, 24) t(t)
    LEFT JOIN q ON q.id = i.id AND q.t = t.t
), fit AS (
    SELECT id, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept FROM grid GROUP BY id
)
SELECT f.id, d.department, f.intercept, f.slope, f.intercept + 24 * f.slope AS forecast
FROM fit f JOIN departments d ON f.id = d.id
