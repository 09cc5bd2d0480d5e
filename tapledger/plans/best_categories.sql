WITH o AS (SELECT DISTINCT txn_id, created_at, chip_id FROM transactions WHERE txn_type = 'order'),
l AS (SELECT DISTINCT * FROM transaction_items),
x AS (SELECT l.quantity, p.category FROM l JOIN o USING (txn_id) JOIN products p USING (product_id)
      WHERE p.category IS NOT NULL)
SELECT category,
       coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS sales_count,
       coalesce(sum(CASE WHEN quantity < 0 THEN quantity END), 0)::BIGINT AS refund_count
FROM x GROUP BY 1
