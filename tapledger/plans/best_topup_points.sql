WITH pts AS (SELECT place_id, name FROM places WHERE place_type = 'topup'),
tx AS (SELECT DISTINCT t.txn_id, t.place_id, t.chip_id, t.created_at FROM transactions t
       WHERE t.txn_type = 'topup' AND t.place_id IN (SELECT place_id FROM pts)),
h AS (SELECT place_id, date_trunc('hour', created_at) AS hour, count(*) AS n FROM tx GROUP BY 1, 2),
g AS (SELECT place_id, sum(n) AS transaction_count, max(n) AS max_hourly_peak, count(*) AS active_hours FROM h GROUP BY 1),
c AS (SELECT place_id, count(DISTINCT chip_id) AS customer_count FROM tx GROUP BY 1),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY g.transaction_count DESC, p.name NULLS LAST, g.place_id) AS INTEGER) AS rank,
         g.place_id, p.name AS entity, g.transaction_count::BIGINT AS transaction_count, c.customer_count,
         g.max_hourly_peak::BIGINT AS max_hourly_peak,
         CAST(g.transaction_count AS DOUBLE) / g.active_hours AS mean_hourly_load,
         CAST(g.transaction_count AS DOUBLE) * 100 / sum(g.transaction_count) OVER () AS topup_share
  FROM g JOIN c USING (place_id) LEFT JOIN pts p USING (place_id))
SELECT * FROM r WHERE rank <= 10
