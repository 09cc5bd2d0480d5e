WITH l AS (SELECT DISTINCT * FROM transaction_items),
o AS (SELECT DISTINCT txn_id, created_at FROM transactions WHERE txn_type = 'order'),
lt AS (SELECT l.*, o.created_at FROM l JOIN o USING (txn_id)),
res AS (
  SELECT lt.*, coalesce(lt.deal_id, (
    SELECT d.deal_id FROM deals d
    WHERE d.vendor_id = lt.vendor_id AND d.valid_from <= lt.created_at
    ORDER BY d.valid_from DESC, d.deal_id DESC LIMIT 1)) AS resolved_deal
  FROM lt),
c AS (
  SELECT r.vendor_id, r.amount, CAST(r.created_at - INTERVAL 6 HOUR AS DATE) AS event_day,
         (CASE WHEN r.amount < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(r.amount) * coalesce(d.commission_bp, 0) + 10000 + r.vat_bp) // (2 * (10000 + r.vat_bp))) AS commission
  FROM res r LEFT JOIN deals d ON d.deal_id = r.resolved_deal)
SELECT c.event_day, c.vendor_id, m.legal_name, sum(c.amount)::BIGINT AS sales, sum(c.commission)::BIGINT AS commission,
       (sum(c.amount) - sum(c.commission))::BIGINT AS payout
FROM c JOIN merchants m ON m.vendor_id = c.vendor_id WHERE NOT m.is_organizer
GROUP BY c.event_day, c.vendor_id, m.legal_name
