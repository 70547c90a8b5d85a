-- The three most hired jobs of 2021 per department id, ties by job id.
WITH c AS (
    SELECT h.department_id, d.department, h.job_id, j.job, count(*) AS hires
    FROM hired_employees h
    JOIN departments d ON h.department_id = d.id
    JOIN jobs j ON h.job_id = j.id
    WHERE h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01'
    GROUP BY 1, 2, 3, 4
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY department_id ORDER BY hires DESC, job_id) AS INTEGER) AS rank
    FROM c
)
SELECT department_id, department, rank, job_id, job, hires FROM r WHERE rank <= 3
