WITH sent AS (
    SELECT DISTINCT batch_id, route, received_at, body FROM batch_requests
), numbered AS (
    SELECT batch_id, route, first_value(batch_id) OVER (
        PARTITION BY route, body ORDER BY received_at, batch_id) AS first_batch_id
    FROM sent
)
SELECT * FROM numbered WHERE batch_id <> first_batch_id
