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
bt AS (SELECT sum(bank) AS balance_unused_refunded,
              coalesce(sum(last - bank) FILTER (WHERE chip_type IS DISTINCT FROM 'VIP'), 0) AS balance_unused_unclaimed FROM b),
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
tp AS (
  SELECT coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0 AND payment_method = 'online'), 0) AS top_up_online,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0 AND payment_method = 'card'), 0) AS top_up_card,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0 AND payment_method = 'cash'), 0) AS top_up_cash,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0 AND payment_method = 'vip'), 0) AS top_up_vip,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'order' AND chip_id IS NULL AND payment_method = 'card'), 0) AS non_chip_card,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'order' AND chip_id IS NULL AND payment_method = 'cash'), 0) AS non_chip_cash
  FROM txd),
vs AS (
  SELECT
    coalesce(sum(amount) FILTER (WHERE NOT org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other') THEN category ELSE 'other' END = 'non_alcoholic'), 0) AS vendor_external_sales_non_alcoholic,
    coalesce(sum(amount) FILTER (WHERE NOT org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other') THEN category ELSE 'other' END = 'beer'), 0) AS vendor_external_sales_beer,
    coalesce(sum(amount) FILTER (WHERE NOT org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other') THEN category ELSE 'other' END = 'wine'), 0) AS vendor_external_sales_wine,
    coalesce(sum(amount) FILTER (WHERE NOT org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other') THEN category ELSE 'other' END = 'spirits'), 0) AS vendor_external_sales_spirits,
    coalesce(sum(amount) FILTER (WHERE NOT org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other') THEN category ELSE 'other' END = 'salty'), 0) AS vendor_external_sales_salty,
    coalesce(sum(amount) FILTER (WHERE NOT org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other') THEN category ELSE 'other' END = 'sweet'), 0) AS vendor_external_sales_sweet,
    coalesce(sum(amount) FILTER (WHERE NOT org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other') THEN category ELSE 'other' END = 'complimentary'), 0) AS vendor_external_sales_complimentary,
    coalesce(sum(amount) FILTER (WHERE NOT org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other') THEN category ELSE 'other' END = 'other'), 0) AS vendor_external_sales_other,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'non_alcoholic'), 0) AS vendor_organizer_sales_non_alcoholic,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'beer'), 0) AS vendor_organizer_sales_beer,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'wine'), 0) AS vendor_organizer_sales_wine,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'spirits'), 0) AS vendor_organizer_sales_spirits,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'salty'), 0) AS vendor_organizer_sales_salty,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'sweet'), 0) AS vendor_organizer_sales_sweet,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'complimentary'), 0) AS vendor_organizer_sales_complimentary,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'other'), 0) AS vendor_organizer_sales_other,
    coalesce(sum(amount) FILTER (WHERE org AND CASE WHEN category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket') THEN category ELSE 'other' END = 'ticket'), 0) AS vendor_organizer_sales_ticket,
    coalesce(sum(commission) FILTER (WHERE NOT org), 0) AS vendor_external_commission
  FROM pl),
w0 AS (
  SELECT tp.*, vs.*, coalesce(bt.balance_unused_refunded, 0) AS balance_unused_refunded,
         coalesce(bt.balance_unused_unclaimed, 0) AS balance_unused_unclaimed,
         top_up_online + top_up_card + top_up_cash + top_up_vip AS top_up_total,
         non_chip_card + non_chip_cash AS non_chip_total,
         vendor_external_sales_non_alcoholic + vendor_external_sales_beer + vendor_external_sales_wine + vendor_external_sales_spirits + vendor_external_sales_salty + vendor_external_sales_sweet + vendor_external_sales_complimentary + vendor_external_sales_other AS vendor_external_sales,
         vendor_organizer_sales_non_alcoholic + vendor_organizer_sales_beer + vendor_organizer_sales_wine + vendor_organizer_sales_spirits + vendor_organizer_sales_salty + vendor_organizer_sales_sweet + vendor_organizer_sales_complimentary + vendor_organizer_sales_other + vendor_organizer_sales_ticket AS vendor_organizer_sales
  FROM tp, vs, bt),
w AS (
  SELECT *, top_up_total + non_chip_total AS event_finances,
         vendor_external_sales + vendor_organizer_sales AS vendor_sales,
         vendor_external_sales - vendor_external_commission AS vendor_external_payout,
         vendor_organizer_sales AS vendor_organizer_expenses,
         balance_unused_refunded + balance_unused_unclaimed AS balance_unused,
         balance_unused_unclaimed AS balance_unused_unclaimed_organizer
  FROM w0),
s AS (
  SELECT *, vendor_external_commission + vendor_organizer_sales - vendor_organizer_expenses
            + balance_unused_unclaimed_organizer AS revenue
  FROM w)
SELECT 'top_up_online' AS source, 'chip_balances' AS target, (top_up_online)::BIGINT AS value FROM s
UNION ALL SELECT 'top_up_card' AS source, 'chip_balances' AS target, (top_up_card)::BIGINT AS value FROM s
UNION ALL SELECT 'top_up_cash' AS source, 'chip_balances' AS target, (top_up_cash)::BIGINT AS value FROM s
UNION ALL SELECT 'top_up_vip' AS source, 'chip_balances' AS target, (top_up_vip)::BIGINT AS value FROM s
UNION ALL SELECT 'chip_balances' AS source, 'event_finances' AS target, (top_up_total)::BIGINT AS value FROM s
UNION ALL SELECT 'non_chip_card' AS source, 'event_finances' AS target, (non_chip_card)::BIGINT AS value FROM s
UNION ALL SELECT 'non_chip_cash' AS source, 'event_finances' AS target, (non_chip_cash)::BIGINT AS value FROM s
UNION ALL SELECT 'event_finances' AS source, 'vendor_sales' AS target, (vendor_sales)::BIGINT AS value FROM s
UNION ALL SELECT 'event_finances' AS source, 'balance_unused' AS target, (balance_unused)::BIGINT AS value FROM s
UNION ALL SELECT 'vendor_sales' AS source, 'vendor_external_sales' AS target, (vendor_external_sales)::BIGINT AS value FROM s
UNION ALL SELECT 'vendor_sales' AS source, 'vendor_organizer_sales' AS target, (vendor_organizer_sales)::BIGINT AS value FROM s
UNION ALL SELECT 'vendor_external_sales' AS source, 'vendor_external_payout' AS target, (vendor_external_payout)::BIGINT AS value FROM s
UNION ALL SELECT 'vendor_organizer_sales' AS source, 'vendor_organizer_expenses' AS target, (vendor_organizer_expenses)::BIGINT AS value FROM s
UNION ALL SELECT 'balance_unused' AS source, 'balance_unused_unclaimed' AS target, (balance_unused_unclaimed)::BIGINT AS value FROM s
UNION ALL SELECT 'balance_unused' AS source, 'balance_unused_refunded' AS target, (balance_unused_refunded)::BIGINT AS value FROM s
UNION ALL SELECT 'vendor_external_sales' AS source, 'organizer_revenue' AS target, (vendor_external_commission)::BIGINT AS value FROM s
UNION ALL SELECT 'vendor_organizer_sales' AS source, 'organizer_revenue' AS target, (vendor_organizer_sales - vendor_organizer_expenses)::BIGINT AS value FROM s
UNION ALL SELECT 'balance_unused_unclaimed' AS source, 'organizer_revenue' AS target, (balance_unused_unclaimed_organizer)::BIGINT AS value FROM s
