-- Jobs with no hire dated in 2021.
SELECT j.id, j.job FROM jobs j
WHERE NOT EXISTS (
    SELECT 1 FROM hired_employees h
    WHERE h.job_id = j.id
      AND h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01')
