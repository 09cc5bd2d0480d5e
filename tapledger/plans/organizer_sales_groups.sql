WITH l AS (SELECT DISTINCT * FROM transaction_items),
o AS (SELECT DISTINCT txn_id FROM transactions WHERE txn_type = 'order'),
x AS (
  SELECT CASE WHEN p.category = 'beer' THEN 'beer'
              WHEN p.category IN ('wine', 'spirits') THEN 'other_alcohol'
              WHEN p.category = 'non_alcoholic' THEN 'non_alcoholic'
              WHEN p.category = 'complimentary' THEN 'complimentary'
              WHEN p.category = 'ticket' THEN 'tickets'
              ELSE 'others' END AS sales_group, l.amount
  FROM l JOIN o USING (txn_id) LEFT JOIN products p USING (product_id) JOIN merchants m ON m.vendor_id = l.vendor_id
  WHERE m.is_organizer),
g AS (SELECT * FROM (VALUES ('beer'), ('other_alcohol'), ('non_alcoholic'), ('complimentary'), ('others'), ('tickets')) v(sales_group))
SELECT g.sales_group, coalesce(sum(x.amount), 0)::BIGINT AS amount FROM g LEFT JOIN x USING (sales_group) GROUP BY 1
