WITH tx AS (SELECT DISTINCT txn_id, txn_type, created_at, processed_at FROM transactions),
h AS (
  SELECT date_trunc('hour', created_at) AS hour, txn_type, count(*) AS count,
         avg(date_diff('microsecond', created_at, processed_at) / 60000000.0::DOUBLE) AS avg_processing_time
  FROM tx GROUP BY 1, 2)
SELECT * FROM h WHERE avg_processing_time >= 2
