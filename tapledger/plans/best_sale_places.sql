WITH tx AS (SELECT DISTINCT txn_id, place_id, chip_id, created_at FROM transactions WHERE txn_type = 'order'),
h AS (SELECT place_id, date_trunc('hour', created_at) AS hour, count(*) AS n, count(DISTINCT chip_id) AS chips
      FROM tx GROUP BY 1, 2),
g AS (SELECT place_id, sum(n) AS transaction_count, sum(chips) AS customer_hours, max(n) AS max_hourly_peak
      FROM h GROUP BY 1),
c AS (SELECT place_id, count(DISTINCT chip_id) AS customer_count FROM tx GROUP BY 1),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY g.transaction_count DESC, p.name NULLS LAST, g.place_id) AS INTEGER) AS rank,
         g.place_id, p.name AS entity, g.transaction_count::BIGINT AS transaction_count, c.customer_count,
         g.customer_hours::BIGINT AS customer_hours, g.max_hourly_peak::BIGINT AS max_hourly_peak,
         CAST(g.transaction_count AS DOUBLE) * 100 / sum(g.transaction_count) OVER () AS order_share
  FROM g JOIN c USING (place_id) LEFT JOIN places p USING (place_id))
SELECT * FROM r WHERE rank <= 10
