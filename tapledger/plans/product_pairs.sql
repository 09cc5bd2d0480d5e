WITH pe AS (
  SELECT p.product_id, p.name, p.category, p.price, p.vendor_id, p.is_returnable,
         coalesce(p.volume_ml, CASE WHEN regexp_matches(p.name, '(?i)(\d+(?:[.,]\d+)?)\s*(ml|cl|dl|l)(?:[^\p{L}]|$)') THEN
           CAST(round(CAST(replace(regexp_extract(p.name, '(?i)(\d+(?:[.,]\d+)?)\s*(ml|cl|dl|l)(?:[^\p{L}]|$)', 1), ',', '.') AS DECIMAL(38, 6))
                * CASE lower(regexp_extract(p.name, '(?i)(\d+(?:[.,]\d+)?)\s*(ml|cl|dl|l)(?:[^\p{L}]|$)', 2))
                    WHEN 'l' THEN 1000 WHEN 'dl' THEN 100 WHEN 'cl' THEN 10 ELSE 1 END) AS INTEGER) END) AS volume_ml,
         coalesce((SELECT r.brand FROM brand_rules r WHERE regexp_matches(p.name, r.pattern) ORDER BY r.priority LIMIT 1),
                  trim(p.name)) AS brand
  FROM products p),
o AS (SELECT DISTINCT txn_id, created_at FROM transactions WHERE txn_type = 'order'),
l AS (SELECT DISTINCT * FROM transaction_items),
x AS (SELECT l.txn_id, l.quantity, o.created_at, pe.category, pe.brand, pe.is_returnable,
             l.quantity * coalesce(pe.volume_ml, 0) AS ml
      FROM l JOIN o USING (txn_id) JOIN pe USING (product_id)),
bb AS (SELECT DISTINCT txn_id, brand FROM x ),
n AS (SELECT count(DISTINCT txn_id) AS baskets FROM bb),
m AS (SELECT brand, count(*) AS c FROM bb GROUP BY 1),
pr AS (SELECT a.brand AS product1, b.brand AS product2, count(*) AS combination_count
       FROM bb a JOIN bb b ON a.txn_id = b.txn_id AND a.brand < b.brand GROUP BY 1, 2),
r AS (SELECT pr.*, row_number() OVER (ORDER BY combination_count DESC, product1, product2) AS rn FROM pr)
SELECT r.product1, r.product2, r.combination_count,
       CAST(r.combination_count AS DOUBLE) * 100 / n.baskets AS percentage_of_all_transactions,
       m1.c AS product1_total_count, m2.c AS product2_total_count,
       CAST(m1.c AS DOUBLE) * 100 / n.baskets AS product1_percentage,
       CAST(m2.c AS DOUBLE) * 100 / n.baskets AS product2_percentage
FROM r JOIN m m1 ON m1.brand = r.product1 JOIN m m2 ON m2.brand = r.product2, n WHERE r.rn <= 20
