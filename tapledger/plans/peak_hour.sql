WITH tx AS (SELECT DISTINCT txn_id, created_at FROM transactions)
SELECT date_trunc('hour', created_at) AS hour, count(*) AS transaction_count
FROM tx GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
