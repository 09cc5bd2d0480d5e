WITH tx AS (SELECT DISTINCT * FROM transactions WHERE chip_id IS NOT NULL),
led AS (
  SELECT chip_id,
         (coalesce(sum(amount) FILTER (WHERE txn_type = 'topup'), 0)
          - coalesce(sum(amount) FILTER (WHERE txn_type = 'order'), 0))::BIGINT AS ledger_balance,
         arg_max(balance_after, (created_at, txn_id)) FILTER (WHERE balance_after IS NOT NULL) AS last_balance
  FROM tx GROUP BY 1)
SELECT led.chip_id, c.is_blocked, led.ledger_balance, led.last_balance,
       led.ledger_balance - led.last_balance AS integrity_error
FROM led LEFT JOIN chips c USING (chip_id)
WHERE led.last_balance IS NOT NULL AND led.last_balance <> led.ledger_balance
