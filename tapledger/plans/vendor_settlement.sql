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
  SELECT r.vendor_id, r.amount,
         (CASE WHEN r.amount < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(r.amount) * coalesce(d.commission_bp, 0) + 10000 + r.vat_bp) // (2 * (10000 + r.vat_bp))) AS commission
  FROM res r LEFT JOIN deals d ON d.deal_id = r.resolved_deal),
v AS (
  SELECT m.vendor_id, m.legal_name, coalesce(sum(c.amount), 0)::BIGINT AS sales,
         coalesce(sum(c.commission), 0)::BIGINT AS commission
  FROM merchants m LEFT JOIN c USING (vendor_id) WHERE NOT m.is_organizer GROUP BY 1, 2)
SELECT vendor_id, legal_name, false AS is_total, sales, commission, sales - commission AS payout FROM v
UNION ALL
SELECT NULL, NULL, true, coalesce(sum(sales), 0)::BIGINT, coalesce(sum(commission), 0)::BIGINT,
       (coalesce(sum(sales), 0) - coalesce(sum(commission), 0))::BIGINT FROM v
