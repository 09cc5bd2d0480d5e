WITH reg AS (SELECT chip_id, min(created_at) AS first FROM transactions
             WHERE txn_type = 'chip_register' AND chip_id IS NOT NULL GROUP BY 1),
a AS (SELECT 'arrivals' AS curve, date_trunc('hour', first) AS hour, count(*) AS n FROM reg GROUP BY 2),
tu AS (SELECT DISTINCT txn_id, created_at FROM transactions
       WHERE txn_type = 'topup' AND amount > 0 AND payment_method IN ('card', 'cash', 'vip')),
t AS (SELECT 'topups' AS curve, date_trunc('hour', created_at) AS hour, count(*) AS n FROM tu GROUP BY 2),
c AS (SELECT *, CAST(hour - INTERVAL 6 HOUR AS DATE) AS day FROM (SELECT * FROM a UNION ALL SELECT * FROM t)),
r AS (SELECT *, row_number() OVER (PARTITION BY curve, day ORDER BY n DESC, hour) AS rn,
             sum(n) OVER (PARTITION BY curve, day) AS day_total, sum(n) OVER (PARTITION BY curve) AS curve_total FROM c)
SELECT curve, day, hour AS peak_hour, n AS peak_count, day_total::BIGINT AS day_total,
       CAST(day_total AS DOUBLE) * 100 / curve_total AS day_share
FROM r WHERE rn = 1
