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
b AS (SELECT brand AS subcategory, sum(ml) AS ml, sum(quantity)::BIGINT AS total_sold FROM x WHERE category = 'beer' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY ml / 1000.0::DOUBLE DESC, subcategory) AS INTEGER) AS rank, subcategory,
       ml / 1000.0::DOUBLE AS total_consumption_liters, total_sold
FROM b
