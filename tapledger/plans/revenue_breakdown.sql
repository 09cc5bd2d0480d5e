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
txd AS (SELECT DISTINCT * FROM transactions),
ld AS (SELECT DISTINCT * FROM transaction_items),
lt AS (SELECT ld.*, o.created_at FROM ld JOIN (SELECT txn_id, created_at FROM txd WHERE txn_type = 'order') o USING (txn_id)),
res AS (
  SELECT lt.*, coalesce(lt.deal_id, (
    SELECT d.deal_id FROM deals d
    WHERE d.vendor_id = lt.vendor_id AND d.valid_from <= lt.created_at
    ORDER BY d.valid_from DESC, d.deal_id DESC LIMIT 1)) AS resolved_deal
  FROM lt),
pl AS (
  SELECT res.txn_id, res.vendor_id, res.amount, p.category, coalesce(m.is_organizer, false) AS org,
         (CASE WHEN res.amount < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(res.amount) * coalesce(d.commission_bp, 0) + 10000 + res.vat_bp) // (2 * (10000 + res.vat_bp))) AS commission
  FROM res LEFT JOIN deals d ON d.deal_id = res.resolved_deal LEFT JOIN products p USING (product_id)
       LEFT JOIN merchants m ON m.vendor_id = res.vendor_id),
tk AS (SELECT unnest(tickets, recursive := true) FROM online_orders)
SELECT 'commission' AS grouped, m.legal_name AS category, pl.vendor_id AS category_id, sum(pl.commission)::BIGINT AS value, true AS is_direct
FROM pl LEFT JOIN merchants m USING (vendor_id) WHERE NOT pl.org GROUP BY m.legal_name, pl.vendor_id
UNION ALL
SELECT 'unclaimed', ct.chip_type, NULL::BIGINT, coalesce((SELECT sum(b.last - b.bank) FROM b WHERE b.chip_type = ct.chip_type), 0)::BIGINT, true
FROM (SELECT DISTINCT chip_type FROM chips WHERE chip_type <> 'VIP') ct
UNION ALL
SELECT 'tickets', min(ticket_type), ticket_type_id, sum(price)::BIGINT, false FROM tk GROUP BY ticket_type_id
UNION ALL
SELECT 'own_sales', coalesce(category, 'other'), NULL::BIGINT, sum(amount)::BIGINT, false FROM pl WHERE org GROUP BY coalesce(category, 'other')
