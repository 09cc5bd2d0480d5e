WITH o AS (SELECT DISTINCT txn_id, chip_id, amount, created_at FROM transactions WHERE txn_type = 'order'),
m AS (SELECT e.entry_id, count(*) AS order_count, sum(o.amount) AS net_amount, count(DISTINCT o.chip_id) AS customer_count
      FROM lineup e JOIN o ON o.created_at >= e.start_time AND o.created_at < e.end_time GROUP BY 1)
SELECT e.entry_id, e.entry_name, e.stage_name, e.start_time, e.end_time,
       coalesce(m.order_count, 0)::BIGINT AS order_count, coalesce(m.net_amount, 0)::BIGINT AS net_amount,
       coalesce(m.customer_count, 0)::BIGINT AS customer_count
FROM lineup e LEFT JOIN m USING (entry_id)
