WITH o AS (SELECT DISTINCT txn_id, created_at, chip_id FROM transactions WHERE txn_type = 'order'),
l AS (SELECT DISTINCT * FROM transaction_items),
x AS (SELECT l.txn_id, l.quantity, o.chip_id, p.name AS product_name, p.category
      FROM l JOIN o USING (txn_id) JOIN products p USING (product_id)),
g AS (
  SELECT product_name, category, count(DISTINCT txn_id) AS transaction_count,
         coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS sales_count,
         coalesce(sum(CASE WHEN quantity < 0 THEN quantity END), 0)::BIGINT AS refund_count,
         count(DISTINCT chip_id) AS customer_count
  FROM x GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY sales_count DESC, product_name, category NULLS LAST) AS INTEGER) AS rank, *
      FROM g)
SELECT rank, product_name, category, transaction_count, sales_count, refund_count, customer_count
FROM r WHERE rank <= 10
