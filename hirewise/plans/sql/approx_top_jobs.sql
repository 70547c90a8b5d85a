-- The ten most hired jobs of 2021 among fully joined hires (exact counts).
WITH c AS (
    SELECT j.id AS job_id, j.job, count(*) AS hires
    FROM hired_employees h
    JOIN departments d ON h.department_id = d.id
    JOIN jobs j ON h.job_id = j.id
    WHERE h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01'
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY hires DESC, job_id) AS INTEGER) AS rank, job_id, job, hires
FROM c ORDER BY hires DESC, job_id LIMIT 10
