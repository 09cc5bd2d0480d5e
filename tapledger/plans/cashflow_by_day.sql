WITH l AS (SELECT DISTINCT * FROM transaction_items),
o AS (SELECT DISTINCT txn_id, created_at FROM transactions WHERE txn_type = 'order'),
txd AS (SELECT DISTINCT * FROM transactions),
lt AS (SELECT l.*, o.created_at FROM l JOIN o USING (txn_id)),
res AS (
  SELECT lt.*, coalesce(lt.deal_id, (
    SELECT d.deal_id FROM deals d
    WHERE d.vendor_id = lt.vendor_id AND d.valid_from <= lt.created_at
    ORDER BY d.valid_from DESC, d.deal_id DESC LIMIT 1)) AS resolved_deal
  FROM lt),
c AS (
  SELECT CAST(r.created_at - INTERVAL 6 HOUR AS DATE) AS event_day, r.amount, coalesce(m.is_organizer, false) AS org,
         (CASE WHEN r.amount < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(r.amount) * coalesce(d.commission_bp, 0) + 10000 + r.vat_bp) // (2 * (10000 + r.vat_bp))) AS commission
  FROM res r LEFT JOIN deals d ON d.deal_id = r.resolved_deal LEFT JOIN merchants m ON m.vendor_id = r.vendor_id),
s AS (
  SELECT event_day, coalesce(sum(amount) FILTER (WHERE NOT org), 0) AS vendor_external_sales,
         coalesce(sum(amount) FILTER (WHERE org), 0) AS vendor_organizer_sales,
         coalesce(sum(commission) FILTER (WHERE NOT org), 0) AS vendor_external_commission
  FROM c GROUP BY 1),
f AS (
  SELECT CAST(created_at - INTERVAL 6 HOUR AS DATE) AS event_day,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0 AND payment_method = 'online'), 0) AS top_up_online,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0 AND payment_method = 'card'), 0) AS top_up_card,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0 AND payment_method = 'cash'), 0) AS top_up_cash,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'topup' AND amount > 0 AND payment_method = 'vip'), 0) AS top_up_vip,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'order' AND chip_id IS NULL AND payment_method = 'card'), 0) AS non_chip_card,
         coalesce(sum(amount) FILTER (WHERE txn_type = 'order' AND chip_id IS NULL AND payment_method = 'cash'), 0) AS non_chip_cash
  FROM txd GROUP BY 1),
j AS (
  SELECT coalesce(f.event_day, s.event_day) AS event_day,
         coalesce(top_up_online, 0) AS top_up_online, coalesce(top_up_card, 0) AS top_up_card,
         coalesce(top_up_cash, 0) AS top_up_cash, coalesce(top_up_vip, 0) AS top_up_vip,
         coalesce(non_chip_card, 0) AS non_chip_card, coalesce(non_chip_cash, 0) AS non_chip_cash,
         coalesce(vendor_external_sales, 0) AS vendor_external_sales,
         coalesce(vendor_organizer_sales, 0) AS vendor_organizer_sales,
         coalesce(vendor_external_commission, 0) AS vendor_external_commission
  FROM f FULL JOIN s ON f.event_day = s.event_day)
SELECT event_day, top_up_online::BIGINT AS top_up_online, top_up_card::BIGINT AS top_up_card,
       top_up_cash::BIGINT AS top_up_cash, top_up_vip::BIGINT AS top_up_vip,
       (top_up_online + top_up_card + top_up_cash + top_up_vip)::BIGINT AS top_up_total,
       non_chip_card::BIGINT AS non_chip_card, non_chip_cash::BIGINT AS non_chip_cash,
       (non_chip_card + non_chip_cash)::BIGINT AS non_chip_total,
       vendor_external_sales::BIGINT AS vendor_external_sales, vendor_organizer_sales::BIGINT AS vendor_organizer_sales,
       vendor_external_commission::BIGINT AS vendor_external_commission
FROM j
