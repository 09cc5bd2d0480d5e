WITH tx AS (SELECT DISTINCT txn_id, payment_method, amount FROM transactions WHERE txn_type = 'order' AND chip_id IS NULL)
SELECT payment_method, false AS is_total, count(*) AS order_count, sum(amount)::BIGINT AS amount FROM tx GROUP BY 1
UNION ALL
SELECT NULL, true, count(*), coalesce(sum(amount), 0)::BIGINT FROM tx
