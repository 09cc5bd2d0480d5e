WITH tx AS (SELECT DISTINCT * FROM transactions),
l AS (SELECT DISTINCT * FROM transaction_items),
pl AS (SELECT txn_id, count(*) AS line_count, sum(amount) AS line_amount FROM l GROUP BY 1),
c AS (SELECT tx.*, coalesce(pl.line_count, 0) AS line_count, coalesce(pl.line_amount, 0) AS line_amount
      FROM tx LEFT JOIN pl USING (txn_id))
SELECT txn_id, event_id, chip_id, place_id, txn_type, payment_method, card_brand, amount, balance_after, created_at,
       processed_at, CAST(created_at - INTERVAL 6 HOUR AS DATE) AS event_day, line_count::BIGINT AS line_count
FROM c
WHERE coalesce(txn_type IN ('order', 'topup', 'chip_register'), false)
  AND NOT (txn_type = 'order' AND amount <> line_amount)
  AND NOT (txn_type <> 'order' AND line_count > 0)
  AND NOT (chip_id IS NULL AND NOT coalesce(payment_method IN ('card', 'cash'), false))
  AND NOT coalesce(processed_at < created_at, false)
