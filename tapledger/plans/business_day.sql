WITH tx AS (SELECT DISTINCT txn_id, created_at FROM transactions)
SELECT txn_id, created_at, CAST(created_at - INTERVAL 6 HOUR AS DATE) AS event_day,
       CAST(date_diff('day', DATE '2026-07-16', CAST(created_at - INTERVAL 6 HOUR AS DATE)) + 1 AS INTEGER) AS day_number
FROM tx
