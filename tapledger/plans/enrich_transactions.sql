WITH tx AS (SELECT DISTINCT * FROM transactions),
l AS (SELECT DISTINCT * FROM transaction_items),
lt AS (SELECT l.*, o.created_at FROM l JOIN (SELECT txn_id, created_at FROM tx WHERE txn_type = 'order') o USING (txn_id)),
res AS (
  SELECT lt.*, coalesce(lt.deal_id, (
    SELECT d.deal_id FROM deals d
    WHERE d.vendor_id = lt.vendor_id AND d.valid_from <= lt.created_at
    ORDER BY d.valid_from DESC, d.deal_id DESC LIMIT 1)) AS resolved_deal
  FROM lt),
c AS (
  SELECT r.txn_id, sum((CASE WHEN r.amount < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(r.amount) * coalesce(d.commission_bp, 0) + 10000 + r.vat_bp) // (2 * (10000 + r.vat_bp)))) AS commission
  FROM res r LEFT JOIN deals d ON d.deal_id = r.resolved_deal GROUP BY 1)
SELECT tx.txn_id,
       CASE WHEN tx.txn_type = 'topup' AND tx.amount >= 0 THEN 'topup'
            WHEN tx.txn_type = 'topup' THEN 'topup_refund'
            WHEN tx.txn_type = 'order' AND tx.amount >= 0 THEN 'sale'
            WHEN tx.txn_type = 'order' THEN 'sale_refund'
            WHEN tx.txn_type = 'chip_register' THEN 'registration' END AS kind,
       tx.chip_id, ch.chip_type, tx.payment_method, tx.place_id, tx.amount,
       (CASE WHEN tx.txn_type = 'order' THEN coalesce(c.commission, 0) ELSE 0 END)::BIGINT AS commission,
       tx.created_at, CAST(tx.created_at - INTERVAL 6 HOUR AS DATE) AS event_day
FROM tx LEFT JOIN c USING (txn_id) LEFT JOIN chips ch ON ch.chip_id = tx.chip_id
