WITH o AS (SELECT DISTINCT txn_id, created_at, chip_id FROM transactions WHERE txn_type = 'order'),
l AS (SELECT DISTINCT * FROM transaction_items),
x AS (SELECT DISTINCT l.vendor_id, l.txn_id, o.chip_id FROM l JOIN o USING (txn_id)),
g AS (SELECT vendor_id, count(*) AS transaction_count, count(DISTINCT chip_id) AS customer_count FROM x GROUP BY 1),
tot AS (SELECT sum(transaction_count) AS all_orders FROM g),
ch AS (SELECT count(DISTINCT chip_id) AS all_chips FROM x),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY g.transaction_count DESC, m.legal_name NULLS LAST, g.vendor_id) AS INTEGER) AS rank,
         g.vendor_id, m.legal_name, g.transaction_count, g.customer_count,
         CAST(g.transaction_count AS DOUBLE) * 100 / tot.all_orders AS order_share,
         CAST(g.customer_count AS DOUBLE) * 100 / NULLIF(ch.all_chips, 0) AS customer_share
  FROM g LEFT JOIN merchants m USING (vendor_id), tot, ch)
SELECT * FROM r WHERE rank <= 10
