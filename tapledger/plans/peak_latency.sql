WITH tx AS (SELECT DISTINCT txn_id, created_at, processed_at FROM transactions),
h AS (
  SELECT date_trunc('hour', created_at) AS hour, count(*) AS n,
         sum(date_diff('microsecond', created_at, processed_at) / 60000000.0::DOUBLE) AS s,
         count(processed_at) AS c
  FROM tx GROUP BY 1),
top AS (SELECT * FROM h ORDER BY n DESC, hour LIMIT 5)
SELECT count(*) AS hours_used, coalesce(sum(n), 0)::BIGINT AS transaction_count,
       CASE WHEN sum(c) > 0 THEN sum(s) / sum(c) END AS avg_processing_minutes
FROM top
