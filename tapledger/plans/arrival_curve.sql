WITH reg AS (SELECT chip_id, min(created_at) AS first FROM transactions
             WHERE txn_type = 'chip_register' AND chip_id IS NOT NULL GROUP BY 1),
h AS (SELECT date_trunc('hour', first) AS hour, count(*) AS register_count FROM reg GROUP BY 1),
s AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h)
SELECT s.hour, coalesce(h.register_count, 0)::BIGINT AS register_count,
       (sum(coalesce(h.register_count, 0)) OVER (ORDER BY s.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total_register_count
FROM s LEFT JOIN h USING (hour)
