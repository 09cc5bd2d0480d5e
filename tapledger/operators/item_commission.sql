WITH l AS (SELECT DISTINCT * FROM transaction_items),
t AS (SELECT DISTINCT txn_id, created_at FROM transactions),
lt AS (SELECT l.*, t.created_at FROM l LEFT JOIN t USING (txn_id)),
res AS (
  SELECT lt.*, coalesce(lt.deal_id, (
    SELECT d.deal_id FROM deals d
    WHERE d.vendor_id = lt.vendor_id AND d.valid_from <= lt.created_at
    ORDER BY d.valid_from DESC, d.deal_id DESC LIMIT 1)) AS resolved_deal
  FROM lt)
SELECT r.txn_id, r.line_no, r.vendor_id, r.resolved_deal AS deal_id,
       coalesce(d.commission_bp, 0) AS commission_bp, r.amount,
       (CASE WHEN r.amount < 0 THEN -1 ELSE 1 END)
         * ((2 * abs(r.amount) * coalesce(d.commission_bp, 0) + 10000 + r.vat_bp) // (2 * (10000 + r.vat_bp))) AS commission
FROM res r LEFT JOIN deals d ON d.deal_id = r.resolved_deal
