-- Number of 2021 department groups, the year's hires and their mean.
WITH counts AS (
    SELECT department_id, count(*) AS hired
    FROM hired_employees
    WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
    GROUP BY department_id
)
SELECT count(*) AS groups,
       CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires,
       CAST(sum(hired) AS DOUBLE) / nullif(count(*), 0) AS mean
FROM counts
