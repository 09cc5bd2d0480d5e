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
led AS (
  SELECT chip_id,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0), 0) AS topped,
         -coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount < 0), 0) AS onsite,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'order'), 0) AS spent,
         (coalesce(sum(amount) FILTER (WHERE txn_type = 'topup'), 0)
          - coalesce(sum(amount) FILTER (WHERE txn_type = 'order'), 0)) AS ledger_balance,
         arg_max(balance_after, (created_at, txn_id)) FILTER (WHERE balance_after IS NOT NULL) AS last_balance
  FROM tx GROUP BY 1),
bank AS (SELECT chip_id, sum(amount_minor) AS bank_refunded FROM r
         WHERE amount_minor IS NOT NULL AND approved_ts IS NOT NULL GROUP BY 1),
ids AS (SELECT chip_id FROM chips UNION SELECT chip_id FROM led UNION SELECT chip_id FROM bank),
b AS (
  SELECT ids.chip_id, c.chip_type, coalesce(led.topped, 0) AS topped, coalesce(led.onsite, 0) AS onsite,
         coalesce(led.spent, 0) AS spent, coalesce(led.ledger_balance, 0) AS ledger,
         coalesce(led.last_balance, coalesce(led.ledger_balance, 0)) AS last, coalesce(bank.bank_refunded, 0) AS bank
  FROM ids LEFT JOIN led USING (chip_id) LEFT JOIN bank USING (chip_id) LEFT JOIN chips c USING (chip_id)),
t AS (SELECT sum(topped) AS topped_up, sum(spent) AS spent, sum(onsite) AS onsite_refunds, sum(bank) AS bank_refunds,
             coalesce(sum(last - bank) FILTER (WHERE chip_type = 'VIP'), 0) AS vip_leftover, sum(ledger - last) AS integrity_errors,
             coalesce(sum(last - bank) FILTER (WHERE chip_type IS DISTINCT FROM 'VIP'), 0) AS unclaimed FROM b)
SELECT 1 AS stage_no, 'topped_up' AS stage, topped_up::BIGINT AS amount, topped_up::BIGINT AS remaining FROM t
UNION ALL SELECT 2, 'spent', spent, topped_up - spent FROM t
UNION ALL SELECT 3, 'onsite_refunds', onsite_refunds, topped_up - spent - onsite_refunds FROM t
UNION ALL SELECT 4, 'bank_refunds', bank_refunds, topped_up - spent - onsite_refunds - bank_refunds FROM t
UNION ALL SELECT 5, 'vip_leftover', vip_leftover, topped_up - spent - onsite_refunds - bank_refunds - vip_leftover FROM t
UNION ALL SELECT 6, 'integrity_errors', integrity_errors, topped_up - spent - onsite_refunds - bank_refunds - vip_leftover - integrity_errors FROM t
UNION ALL SELECT 7, 'unclaimed', unclaimed, unclaimed FROM t
