WITH tx AS (SELECT DISTINCT txn_id, txn_type, created_at, processed_at FROM transactions)
SELECT CAST(date_trunc('hour', created_at) - INTERVAL 6 HOUR AS DATE) AS event_day, date_trunc('hour', created_at) AS hour,
       txn_type, count(*) AS txn_count, count(processed_at) AS processed_count,
       coalesce(sum(date_diff('microsecond', created_at, processed_at)), 0)::BIGINT AS processing_us_sum
FROM tx GROUP BY 2, 3
