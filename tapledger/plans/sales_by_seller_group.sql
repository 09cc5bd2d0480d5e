WITH l AS (SELECT DISTINCT * FROM transaction_items),
o AS (SELECT DISTINCT txn_id FROM transactions WHERE txn_type = 'order'),
x AS (
  SELECT CASE WHEN coalesce(m.is_organizer, false) THEN 'organizer' ELSE 'external' END AS source,
         CASE WHEN p.category IN ('non_alcoholic', 'beer', 'wine', 'spirits', 'salty', 'sweet', 'complimentary', 'other', 'ticket')
              THEN p.category ELSE 'other' END AS cat, l.amount
  FROM l JOIN o USING (txn_id) LEFT JOIN products p USING (product_id) LEFT JOIN merchants m ON m.vendor_id = l.vendor_id),
s AS (SELECT * FROM (VALUES ('organizer'), ('external')) v(source))
SELECT s.source, coalesce(sum(x.amount), 0)::BIGINT AS total,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'non_alcoholic'), 0)::BIGINT AS non_alcoholic,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'beer'), 0)::BIGINT AS beer,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'wine'), 0)::BIGINT AS wine,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'spirits'), 0)::BIGINT AS spirits,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'salty'), 0)::BIGINT AS salty,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'sweet'), 0)::BIGINT AS sweet,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'complimentary'), 0)::BIGINT AS complimentary,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'other'), 0)::BIGINT AS other,
       coalesce(sum(x.amount) FILTER (WHERE cat = 'ticket'), 0)::BIGINT AS ticket
FROM s LEFT JOIN x USING (source) GROUP BY s.source
