WITH txd AS (SELECT DISTINCT * FROM transactions),
ld AS (SELECT DISTINCT * FROM transaction_items),
lt AS (SELECT ld.*, o.created_at FROM ld JOIN (SELECT txn_id, created_at FROM txd WHERE txn_type = 'order') o USING (txn_id)),
res AS (
  SELECT lt.*, coalesce(lt.deal_id, (
    SELECT d.deal_id FROM deals d
    WHERE d.vendor_id = lt.vendor_id AND d.valid_from <= lt.created_at
    ORDER BY d.valid_from DESC, d.deal_id DESC LIMIT 1)) AS resolved_deal
  FROM lt),
cm AS (
  SELECT res.txn_id, sum((CASE WHEN res.amount < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(res.amount) * coalesce(d.commission_bp, 0) + 10000 + res.vat_bp) // (2 * (10000 + res.vat_bp)))) AS commission
  FROM res LEFT JOIN deals d ON d.deal_id = res.resolved_deal GROUP BY 1),
x AS (
  SELECT txd.txn_type, txd.amount, coalesce(cm.commission, 0) AS commission,
         coalesce(ch.chip_type = 'VIP', false) AS vip,
         CAST(CAST(txd.created_at - INTERVAL 6 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR AS base, txd.created_at
  FROM txd LEFT JOIN cm USING (txn_id) LEFT JOIN chips ch ON ch.chip_id = txd.chip_id),
y AS (SELECT *, base + to_minutes(CAST(floor(date_diff('minute', base, created_at) / 60) * 60 AS BIGINT)) AS slot_start FROM x),
per AS (
  SELECT slot_start, count(*) AS transaction_count, sum(amount) AS transaction_sum,
         coalesce(sum(commission) FILTER (WHERE txn_type = 'order'), 0) AS org_comm,
         count(*) FILTER (WHERE txn_type = 'order' AND NOT vip) AS regular_order_count,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'order' AND NOT vip), 0) AS regular_order_amount,
         count(*) FILTER (WHERE txn_type = 'order' AND vip) AS vip_order_count,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'order' AND vip), 0) AS vip_order_amount,
         count(*) FILTER (WHERE txn_type = 'topup' AND NOT vip) AS topup_count,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND NOT vip), 0) AS topup_amount,
         count(*) FILTER (WHERE txn_type = 'topup' AND vip) AS vip_topup_count,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND vip), 0) AS vip_topup_amount
  FROM y GROUP BY 1),
sp AS (SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 60 MINUTE)) AS slot_start FROM per),
ts AS (SELECT sp.slot_start, coalesce(per.transaction_count, 0)::BIGINT AS transaction_count, coalesce(per.transaction_sum, 0)::BIGINT AS transaction_sum, coalesce(per.org_comm, 0)::BIGINT AS org_comm, coalesce(per.regular_order_count, 0)::BIGINT AS regular_order_count, coalesce(per.regular_order_amount, 0)::BIGINT AS regular_order_amount, coalesce(per.vip_order_count, 0)::BIGINT AS vip_order_count, coalesce(per.vip_order_amount, 0)::BIGINT AS vip_order_amount, coalesce(per.topup_count, 0)::BIGINT AS topup_count, coalesce(per.topup_amount, 0)::BIGINT AS topup_amount, coalesce(per.vip_topup_count, 0)::BIGINT AS vip_topup_count, coalesce(per.vip_topup_amount, 0)::BIGINT AS vip_topup_amount
       FROM sp LEFT JOIN per USING (slot_start))
SELECT * FROM ts
