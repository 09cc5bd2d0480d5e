WITH tu AS (SELECT DISTINCT txn_id, created_at FROM transactions
            WHERE txn_type = 'topup' AND amount > 0 AND payment_method IN ('card', 'cash', 'vip')),
h AS (SELECT date_trunc('hour', created_at) AS hour, count(*) AS topup_count FROM tu GROUP BY 1),
s AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h)
SELECT s.hour, coalesce(h.topup_count, 0)::BIGINT AS topup_count,
       (sum(coalesce(h.topup_count, 0)) OVER (ORDER BY s.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total_topup_count
FROM s LEFT JOIN h USING (hour)
