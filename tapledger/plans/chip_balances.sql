WITH r AS (
  SELECT refund_id, chip_id,
         CASE WHEN regexp_full_match(regexp_replace(amount, '[ ' || chr(160) || chr(8239) || ']', '', 'g'), '[+-]?\d+([.,]\d{1,2})?')
              THEN CAST(CAST(replace(regexp_replace(amount, '[ ' || chr(160) || chr(8239) || ']', '', 'g'), ',', '.') AS DECIMAL(38, 2)) * 100 AS BIGINT)
         END AS amount_minor,
         email, country, bank_code, bank_name, request_source,
         CASE WHEN regexp_full_match(trim(created_at), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(created_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%f')
              WHEN regexp_full_match(trim(created_at), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN try_strptime(trim(created_at), '%d.%m.%Y %H:%M')
         END AS created_ts,
         CASE WHEN regexp_full_match(trim(approved_at), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(approved_at), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(approved_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN try_strptime(trim(approved_at), '%Y-%m-%dT%H:%M:%S.%f')
              WHEN regexp_full_match(trim(approved_at), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN try_strptime(trim(approved_at), '%d.%m.%Y %H:%M')
         END AS approved_ts,
         amount AS amount_text, created_at AS created_text, approved_at AS approved_text
  FROM credit_refunds),
tx AS (SELECT DISTINCT * FROM transactions WHERE chip_id IS NOT NULL),
led AS (SELECT chip_id, (coalesce(sum(amount) FILTER (WHERE txn_type = 'topup'), 0) - coalesce(sum(amount) FILTER (WHERE txn_type = 'order'), 0))::BIGINT AS ledger_balance,
               arg_max(balance_after, (created_at, txn_id)) FILTER (WHERE balance_after IS NOT NULL) AS last_balance FROM tx GROUP BY 1),
bank AS (SELECT chip_id, sum(amount_minor)::BIGINT AS bank_refunded FROM r WHERE amount_minor IS NOT NULL AND approved_ts IS NOT NULL GROUP BY 1)
SELECT c.chip_id, coalesce(led.ledger_balance, 0)::BIGINT AS ledger_balance, led.last_balance,
       coalesce(led.ledger_balance, 0) - led.last_balance AS integrity_error, coalesce(bank.bank_refunded, 0)::BIGINT AS bank_refunded,
       led.last_balance - coalesce(bank.bank_refunded, 0) AS actual_balance
FROM chips c LEFT JOIN led USING (chip_id) LEFT JOIN bank USING (chip_id)
