-- Departments with no hire dated in 2021.
SELECT d.id, d.department FROM departments d
WHERE NOT EXISTS (
    SELECT 1 FROM hired_employees h
    WHERE h.department_id = d.id
      AND h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01')
